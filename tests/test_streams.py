"""Streaming totals over files that arrive piece by piece."""

import os

from jangbu.streaming import totals

CARD_USES = "sq_sbook long, company string, da_sbook string, ty_jungstat int, mn_total long"


def deliver(spark, schema, folder, files):
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run(spark, schema, folder, job, scratch_dir):
    """Totals after all files that are there, and the number of results written so far."""
    stream = totals.start_totals(spark, folder, spark.createDataFrame([], schema).schema, job, f"{scratch_dir}/state", f"{scratch_dir}/out", available_now=True)
    stream.awaitTermination()
    epochs = [name for name in os.listdir(f"{scratch_dir}/out") if name.startswith("epoch=")]
    return {tuple(row) for row in totals.latest_totals(spark, f"{scratch_dir}/out").collect()}, len(epochs)


def test_small_files_of_card_uses_share_a_batch_and_a_restart_counts_none_twice(spark, scratch_dir):
    folder = f"{scratch_dir}/uses"
    deliver(spark, CARD_USES, folder, [[(n, "c1", "20240105", 1, 100)] for n in range(4)])
    assert run(spark, CARD_USES, folder, totals.card_use_totals, scratch_dir) == ({("c1", "202401", 1, 4, 400, 0)}, 1)
    deliver(spark, CARD_USES, folder, [[(3, "c1", "20240105", 1, 100)], [(4, "c1", "20240131", 1, -30)]])
    assert run(spark, CARD_USES, folder, totals.card_use_totals, scratch_dir) == ({("c1", "202401", 1, 5, 370, 1)}, 2)


def test_small_files_of_journal_lines_share_a_batch_and_late_lines_count(spark, scratch_dir):
    schema, folder = "key_acctit long, company string, da_date string, key_gr int, mn_bungae1 long, mn_bungae2 long", f"{scratch_dir}/lines"
    deliver(spark, schema, folder, [[(n, "c1", "20240301", 19, 50, 0)] for n in range(3)])
    assert run(spark, schema, folder, totals.journal_month_totals, scratch_dir) == ({("c1", "202403", 19, 3, 150, 0, 150)}, 1)
    deliver(spark, schema, folder, [[(2, "c1", "20240301", 19, 50, 0), (9, "c1", "20240102", 19, 0, 20)]])
    expected = {("c1", "202403", 19, 3, 150, 0, 150), ("c1", "202401", 19, 1, 0, 20, -20)}
    assert run(spark, schema, folder, totals.journal_month_totals, scratch_dir) == (expected, 2)


def test_new_keys_are_stored_without_counting_them(spark, scratch_dir):
    folder = f"{scratch_dir}/uses"
    deliver(spark, CARD_USES, folder, [[(n, "c1", "20240105", 1, 100) for n in (1, 2, 2)]])
    stream = totals.start_totals(spark, folder, spark.createDataFrame([], CARD_USES).schema, totals.card_use_totals, f"{scratch_dir}/state", f"{scratch_dir}/out", available_now=True)
    stream.awaitTermination()
    assert [(state["numRowsUpdated"] > 0, state["numRowsTotal"]) for state in stream.lastProgress["stateOperators"]] == [(True, 0)] * 2
    assert [row.uses for row in totals.latest_totals(spark, f"{scratch_dir}/out").collect()] == [2]
