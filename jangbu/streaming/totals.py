"""Streaming totals of card uses and journal lines as the data arrives.

Both jobs read Parquet files from a source folder (or glob) as a stream, drop re-delivered records by their
key with streaming state, and keep running totals per company and month in complete mode. No watermark is
set on purpose: a line keyed months after its date still counts, so the dedup state holds every key seen;
at scale that state belongs in the RocksDB state store (see ``jangbu.session.DEFAULT_CONF``), which keeps
it on local disk and in the checkpoint instead of on the JVM heap.

Each micro-batch's complete result is written to ``<sink>/epoch=<id>``; a restart from the checkpoint
replays at most the last epoch into the same folder, so totals are never counted twice. The newest epoch
folder holds the current totals.

A micro-batch takes files up to a number of bytes, not a number of files: each one stores the state of all
partitions and writes all totals, which costs seconds whether it read one small file or a thousand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jangbu.sources.sinks import new_run_dir
from jangbu.sources.tables import CARD_SLIPS, JOURNAL_LINES, table_path

# Input of one micro-batch. A restart repeats at most that much work.
BYTES_PER_TRIGGER = 1 << 30


def stream_path(tables_dir: str, name: str) -> str:
    """Streaming source path of a table: its folder, or a glob matching exactly its single Parquet file."""
    path = table_path(tables_dir, name)
    if path.endswith(".parquet") and ("://" in path or os.path.isfile(path)):
        return path[:-1] + "[t]"
    return path


def card_use_totals(uses: DataFrame) -> DataFrame:
    """Running totals of card uses per company, month (yyyyMM of the use date) and status: distinct uses,
    their amount and the number of refunds (negative totals); a re-delivered sq_sbook counts once."""
    distinct = uses.dropDuplicates(["sq_sbook"])
    return distinct.groupBy("company", F.substring("da_sbook", 1, 6).alias("month"), "ty_jungstat").agg(
        F.count(F.lit(1)).cast("bigint").alias("uses"),
        F.coalesce(F.sum("mn_total"), F.lit(0)).cast("bigint").alias("amount"),
        F.count(F.when(F.col("mn_total") < 0, F.lit(1))).cast("bigint").alias("refunds"),
    )


def journal_month_totals(lines: DataFrame) -> DataFrame:
    """Running debit and credit totals per company, month (yyyyMM of da_date) and account group over
    distinct key_acctit, late lines included."""
    distinct = lines.dropDuplicates(["key_acctit"])
    agg = distinct.groupBy("company", F.substring("da_date", 1, 6).alias("month"), "key_gr").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("mn_bungae1"), F.lit(0)).cast("bigint").alias("debit"),
        F.coalesce(F.sum("mn_bungae2"), F.lit(0)).cast("bigint").alias("credit"),
    )
    return agg.withColumn("balance", F.col("debit") - F.col("credit"))


def _write_epoch(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id}")

    return write


def start_totals(
    spark: SparkSession,
    source: str,
    schema,
    totals,
    checkpoint: str,
    sink: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a streaming totals job: ``totals`` applied to the Parquet stream at ``source``."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(source)
    writer = totals(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _write_epoch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals of the newest epoch written to ``sink``."""
    all_epochs = spark.read.parquet(sink)
    newest = all_epochs.agg(F.max("epoch").alias("epoch"))
    return all_epochs.join(newest, "epoch", "left_semi").drop("epoch")


def _run_to_end(spark: SparkSession, tables_dir: str, name: str, totals, kind: str) -> DataFrame:
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    run = new_run_dir(spark, kind)
    q = start_totals(spark, stream_path(tables_dir, name), schema, totals, f"{run}/checkpoint", f"{run}/sink", available_now=True)
    q.awaitTermination()
    return latest_totals(spark, f"{run}/sink")


def card_uses_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the card uses of ``tables_dir`` to the end and return the final totals."""
    return _run_to_end(spark, tables_dir, CARD_SLIPS, card_use_totals, "card_stream")


def journal_stream_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the journal lines of ``tables_dir`` to the end and return the final month totals."""
    return _run_to_end(spark, tables_dir, JOURNAL_LINES, journal_month_totals, "journal_stream")


CARD_USES_STREAM_TOTALS_SQL = """
select company, substr(da_sbook, 1, 6) as month, ty_jungstat, count(*) as uses, coalesce(sum(mn_total), 0) as amount,
       count(*) filter (where mn_total < 0) as refunds
from (select distinct on (sq_sbook) * from card_slips) group by all
"""

JOURNAL_STREAM_MONTH_TOTALS_SQL = """
select company, substr(da_date, 1, 6) as month, key_gr, count(*) as lines, coalesce(sum(mn_bungae1), 0) as debit,
       coalesce(sum(mn_bungae2), 0) as credit, coalesce(sum(mn_bungae1), 0) - coalesce(sum(mn_bungae2), 0) as balance
from (select distinct on (key_acctit) * from journal_lines) group by all
"""
