"""How rows with long texts are sent to Python workers, and how steps with large shuffles are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jangbu.functions.joins import materialized

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 256
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small_batches(spark: SparkSession) -> None:
    """Send at most 256 rows at once, unless the session has a number of its own.

    Spark's default of 10,000 texts makes buffers of tens of megabytes that grow by copying; small ones took a sixth of
    the time. Results don't depend on it.
    """
    if spark.conf.get(ROWS) == "10000":
        spark.conf.set(ROWS, str(TEXTS_PER_BATCH))


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the checkpoint folder, with the shuffle files of that step freed at once.

    Spark otherwise keeps them until the driver's next garbage collection, so the shuffles of all steps would fill the disks
    together. A query reads the setting when it is made, hence the select.
    """
    conf = rows.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return materialized(rows.select("*"))
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)
