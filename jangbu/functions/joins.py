"""Joins against small derived tables, broadcast only behind a size check.

Lookup sides in this library are aggregates (one row per file, account or trader of a company-year), so
their size grows with the number of companies, not with the ledger lines. Still, nothing guarantees they
stay small, so the side is counted first (bounded by ``limit``) and broadcast only when it has at most
``max_rows`` rows; beyond that the plan falls back to a shuffle join, where adaptive execution splits
skewed partitions.

When several lookups share one bound (for example every per-company-year table has at most as many rows
as there are company-years), check the bound once with ``fits_broadcast`` and pass the answer to
``join_checked`` instead of counting each side again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that are still broadcast. Lookup rows here are < 200 bytes, so this keeps a
# broadcast well under 100 MB.
BROADCAST_MAX_ROWS = 500_000


def fits_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (runs one bounded count)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_checked(big: DataFrame, small: DataFrame, on, how: str, fits: bool) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its bound was checked (``fits``)."""
    return big.join(F.broadcast(small) if fits else small, on, how)


def materialized(small: DataFrame) -> DataFrame:
    """``small`` written once to the session's checkpoint folder when one is set (``spark.checkpoint.dir``),
    so that its size check and the join read the stored rows instead of computing the aggregate twice.
    Without a checkpoint folder the rows are computed for each use."""
    if small.sparkSession.sparkContext.getCheckpointDir():
        return small.checkpoint()
    return small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a derived lookup table, broadcasting the lookup only when its size is checked.
    The lookup is materialized first, so the scan that derives it runs once."""
    small = materialized(small)
    return join_checked(big, small, on, how, fits_broadcast(small, max_rows))
