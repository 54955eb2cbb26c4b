"""What the stored aggregate and the reports job do when data changes between runs. All ledger lines are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.operators import charts
from jangbu.plans import jobs
from jangbu.sources.ledger import current_ledger
from tests.ledger_builder import ledger_df, line
from tests.oracle import _norm

OLD, NEW = "result_2024_v1_20250101_000000.json", "result_2024_v2_20250201_000000.json"


def _rows(df):
    return sorted((tuple(_norm(v, 6) for v in row) for row in df.collect()), key=repr)


def _write(spark, folder, rows):
    ledger_df(spark, rows).write.mode("overwrite").parquet(os.path.join(folder, "ledger_rows.parquet"))


def test_only_changed_company_years_are_aggregated_again(spark, scratch_dir, monkeypatch):
    seen = []
    write = jobs.write_cube
    monkeypatch.setattr(jobs, "write_cube", lambda lines, files, *rest: (seen.append(_rows(files.select("company"))), write(lines, files, *rest)))
    first = [line(0), line(1, trader=None, net_amount=None), line(2, trader=""), line(0, company="c2")]

    def totals(rows):
        _write(spark, scratch_dir, rows)
        found = jobs.cube7(spark, scratch_dir)
        return {r.company: (r.a, r.n, r.m) for r in found.groupBy("company").agg(F.sum("amount").alias("a"), F.sum("lines").alias("n"), F.sum("amounts").alias("m")).collect()}

    assert totals(first) == {"c1": (2000, 3, 2), "c2": (1000, 1, 1)}
    assert totals(first) == {"c1": (2000, 3, 2), "c2": (1000, 1, 1)}
    # A newer file, then other data under the same name.
    assert totals(first + [line(0, file_name=NEW, net_amount=5)]) == {"c1": (5, 1, 1), "c2": (1000, 1, 1)}
    assert totals(first + [line(0, file_name=NEW, net_amount=7)]) == {"c1": (7, 1, 1), "c2": (1000, 1, 1)}
    assert seen == [[("c1",), ("c2",)], [("c1",)], [("c1",)]]


@pytest.mark.parametrize("first", ["job", "summary"])
def test_summary_from_stored_reports_equals_summary_from_lines(spark, scratch_dir, first):
    _write(spark, scratch_dir, [line(0), line(1, trader=None, acct_date="2024"), line(0, company="c2", evidence_type=88.5, source=S.SOURCE_CARD_MISSING)])
    if first == "job":
        jobs.ledger_reports_job(spark, scratch_dir).count()
    parts = lambda df: sorted((r.company, r.section, r.part, r.json) for r in df.collect() if r.section != "meta")
    assert parts(jobs.stored_summary_document(spark, scratch_dir)) == parts(jobs.summary_document(current_ledger(spark, scratch_dir)))
    if first == "summary":
        assert {r.report for r in jobs.ledger_reports_job(spark, scratch_dir).collect()} > set(jobs.SUMMARY_SECTIONS) - {"anomaly_swing", "anomalies"}


def test_small_report_of_many_company_years_is_written_by_several_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FOLDERS_PER_TASK", 4)
    monkeypatch.setattr(jobs, "LINES_PER_TASK", 1)
    _write(spark, scratch_dir, [line(n, company=f"c{n % 24}") for n in range(48)])
    out = os.path.join(scratch_dir, "out")
    found = jobs.ledger_reports_job_into(spark, scratch_dir, out, {"pl_overview": charts.pl_overview})
    assert _rows(found) == sorted((f"c{n}", 2024, "pl_overview", 1) for n in range(24))
    name = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    assert spark.read.parquet(f"{out}/reports/pl_overview").select(name).distinct().count() > 1


def test_company_years_share_folders_and_keep_their_rows_when_one_is_replaced(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "FOLDERS", 3)
    monkeypatch.setattr(jobs, "LEDGER_REPORTS", {"cost_structure": charts.cost_structure, "weekday_counts": charts.weekday_counts})
    rows = [line(0, company=f"c{n}", pl_class=S.CLASS_COST, account="원재료비") for n in range(12)]
    jobs.refresh_ledger(spark, ledger_df(spark, rows), scratch_dir)
    files = spark.read.parquet(f"{scratch_dir}/reports/cost_structure").select(F.input_file_name()).distinct()
    assert files.count() <= 3

    def totals():
        return {r.company: r.amount for r in jobs.current_report_rows(spark, scratch_dir, "cost_structure").collect()}

    assert totals() == {f"c{n}": 1000 for n in range(12)}
    jobs.refresh_ledger(spark, ledger_df(spark, [line(0, company="c5", file_name=NEW, pl_class=S.CLASS_COST, account="원재료비", net_amount=7)]), scratch_dir)
    assert totals() == {f"c{n}": 7 if n == 5 else 1000 for n in range(12)}
    assert spark.read.parquet(f"{scratch_dir}/reports/cost_structure").count() == 12
