"""Approximate aggregates for very large ledgers: fixed-size sketches per group instead of exact state.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and ``percentile_approx`` a bounded
quantile summary, so the memory per group stays constant however many lines or distinct values it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE = ["company", "fiscal_year"]


def approx_distinct_traders(led: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null traders per account ('' counts as a trader)."""
    return led.groupBy(*SCOPE, "account").agg(F.approx_count_distinct("trader", rsd).cast("bigint").alias("traders"))


def approx_amount_quantiles(led: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50/90/99% quantiles of |amount| per P&L class; the relative rank error
    is at most 1 / ``accuracy``."""
    a = F.abs(F.col("net_amount"))
    agg = (
        led.where(F.col("net_amount").isNotNull())
        .groupBy(*SCOPE, "pl_class")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx(a, [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return agg.select(
        *SCOPE, "pl_class", "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )
