"""Mix document sources to target weights by repeating documents.

The words of each source are counted first. From them come the target of each source and its repetition rate
(target / words). Each document is then taken floor(rate) times, plus once more with the probability of the
fraction; that draw is a hash of the document's id and a seed, so reruns agree and no task needs to know what
another one drew.

Odd rows: a document without text has size 0. Documents without a source form a source of their own, the last in
order. Documents without an id are drawn by their text. Repeated rows are drawn alike. A source without words has
target 0 and its documents are not taken. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jangbu.functions.joins import join_small, materialized
from jangbu.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_RATE = 2.0
SEED = 20


def word_count(text: str | Column) -> Column:
    """Number of words (runs without ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_rate: float = MAX_RATE
) -> DataFrame:
    """One row per source of ``sized`` (columns source, size): source, source_size, target and rate.

    Sources in code point order (null last) get ``weights`` in turn. Together they get ``share`` times all words, in
    proportion to their weights, but none more than ``max_rate`` times its own words; what a capped source can't
    take goes to the others by weight. With the sources sorted by the level at which they reach their cap, the level
    of the others is the highest of (words left) / (weights left), so one pass of running sums finds it. The windows
    run over one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    upward = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.lit(max_rate) * F.coalesce(F.sum("source_size").over(upward), F.lit(0))
    level = weighted.withColumn("_level", left / F.sum("_weight").over(onward))
    cap = F.lit(max_rate) * F.col("source_size")
    target = F.least(cap, F.max("_level").over(everything) * F.col("_weight"))
    return level.select("source", "source_size", target.cast("double").alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )


def draw(id_column: str | Column, text: str | Column, seed: int = SEED) -> Column:
    """A number in [0, 1) fixed by the document's id (by its text where the id is null) and ``seed``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col(id_column).cast("string"), F.col(text))), 11)
    return bits / F.lit(float(2**53))


def with_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``docs`` (columns source and _draw among others) with source_size, target and copies in place of _draw."""
    t = targets.select(F.col("source").alias("_source"), "source_size", "target", "rate")
    joined = join_small(docs, t, F.expr("source <=> _source"), "left")
    extra = (F.col("_draw") < F.col("rate") - F.floor("rate")).cast("bigint")
    return joined.withColumn("copies", F.floor("rate") + extra).drop("_source", "_draw", "rate")


def mixed(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as it is taken, with its own columns."""
    rows = docs.select(
        F.col(source).alias("source"), word_count(text).alias("size"), draw(id_column, text, seed).alias("_draw"),
        F.struct(*docs.columns).alias("_row"),
    )
    taken = with_copies(rows.drop("size"), source_targets(rows.select("source", "size")))
    return taken.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken (words, repeats counted), copies."""
    docs = read_table(spark, tables_dir, "documents")
    sized = materialized(docs.select("doc_id", "source", word_count("text").alias("size"), draw("doc_id", "text").alias("_draw")))
    return with_copies(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "copies"
    )
