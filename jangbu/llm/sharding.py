"""Shards whose mixture of sources matches the whole table, by proportional stratified interleaving.

The rows of each source are put in a seeded random order. A row's fractional rank is (rank - 1/2) / (rows of its
source); sorting all rows by it spreads every source evenly over the line, and the line is cut into shards whose row
counts differ by one at most.

No source and no stretch of the line is ranked in one task: rows are ranked inside small ranges of the hash (then of
the fractional rank), and the number of rows before each range comes from the counts.

Odd rows: a null text has no bytes and no checksum of its own (that of the empty text). Rows without a source form a
source. Rows without an id are ordered by their text's checksum. Repeated rows are separate rows. An empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jangbu.functions.joins import join_small, materialized
from jangbu.sources.tables import read_table

SHARDS = 24
SEED = 10
ROW_BYTES = 8
# Ranges of the hash and of the fractional rank; each is sorted by one task.
RANGES = 4096


def interleaved(rows: DataFrame, shards: int = SHARDS, seed: int = SEED, ranges: int = RANGES) -> DataFrame:
    """``rows`` (columns doc_id, source, text_crc32 among others) with shard (0 to shards - 1) and slot (gapless from 0)."""
    stratum = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keyed = rows.withColumn("_stratum", stratum).withColumn("_hash", F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_crc32")))
    keyed = keyed.withColumn("_range", F.pmod("_hash", F.lit(ranges)))

    counts = materialized(keyed.groupBy("_stratum", "_range").agg(F.count(F.lit(1)).alias("_count")))
    whole = Window.partitionBy("_stratum")
    before = F.coalesce(F.sum("_count").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = counts.select("_stratum", "_range", before.alias("_before"), F.sum("_count").over(whole).alias("_all"))
    order = Window.partitionBy("_stratum", "_range").orderBy("_hash", "doc_id", "text_crc32")
    ranked = join_small(keyed, places, ["_stratum", "_range"]).withColumn("_odd", 2 * (F.col("_before") + F.row_number().over(order)) - 1)
    # _odd / (2 * _all) is the fractional rank; whole numbers keep the ranges exact.
    ranked = ranked.withColumn("_part", F.expr(f"(_odd * {ranges}) div (2 * _all)"))

    # Rows of a source before range p: those with _odd * ranges < 2 * _all * p.
    sources = counts.groupBy("_stratum").agg(F.sum("_count").alias("_all"))
    starts = (
        sources.select("_all", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(ranges - 1).cast("bigint"))).alias("_part"))
        .groupBy("_part")
        .agg(F.sum(F.expr(f"((2 * _all * _part + {ranges - 1}) div {ranges}) div 2")).alias("_start"), F.sum("_all").alias("_rows"))
    )
    along = Window.partitionBy("_part").orderBy(F.col("_odd") / F.col("_all"), "_stratum")
    placed = join_small(ranked.drop("_before"), starts, "_part").withColumn("_at", F.col("_start") + F.row_number().over(along) - 1)
    shard = F.expr(f"(_at * {shards}) div _rows")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.expr(f"_at - (shard * _rows + {shards - 1}) div {shards}").cast("bigint")
    ).select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document in 24 shards: doc_id, size, text_crc32, law, shard, slot, grown_shard (null: by rows)."""
    docs = read_table(spark, tables_dir, "documents")
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialized(docs.select(
        "doc_id", "source", (F.octet_length(content) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(content).alias("text_crc32")
    ))
    return interleaved(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
