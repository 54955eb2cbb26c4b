"""Spark session with the settings the library relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every plan in this library assumes: UTC for timestamp arithmetic, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion) and ANSI mode, so that bad
# casts are explicit (the code uses try_cast / try_to_date where input may be dirty).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed lookup tables are removed once the plans that used them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming dedup state of every key seen lives on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting its rows would take one more lookup for each new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_session(master: str | None = None, app_name: str = "jangbu", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession configured for the ledger jobs.

    On a cluster call it without ``master``; the cluster manager decides. ``conf`` overrides the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (None when unset)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None
