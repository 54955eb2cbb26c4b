"""Numbers for the rows of each group in a given order, however many rows one group has."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, groups: list[str], order: list[str | Column], name: str) -> DataFrame:
    """``rows`` with ``name``: 1, 2, 3... within each combination of ``groups``, by ``order``, which must not leave ties.

    The rows are sorted into ranges, each numbered on its own, so a dominant group is spread over several tasks. A range can
    only continue one group of the ranges before it, so the table of the numbers used up there has at most one row for each
    range and is broadcast. The ranges are stored once, since both steps have to see the same ones."""
    stored = rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = stored.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    used = sizes.withColumn("_used", F.sum("_rows").over(earlier)).where("_used > 0")
    used = used.select(F.col("_range").alias("_at"), "_used", *[F.col(g).alias(f"_{i}") for i, g in enumerate(groups)])
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{i}")) for i, g in enumerate(groups)], F.col("_range") == F.col("_at"))
    place = F.row_number().over(Window.partitionBy(*groups, "_range").orderBy(*order))
    placed = stored.withColumn("_place", place).join(F.broadcast(used), same, "left")
    return placed.select(*rows.columns, (F.coalesce("_used", F.lit(0)) + F.col("_place")).cast("bigint").alias(name))
