"""Where jobs write: folders under the session's shared storage, one new folder per run.

The root is the session's ``spark.checkpoint.dir`` (the shared folder the cluster names for lineage cuts). Nothing here deletes anything: every run that needs
scratch or quarantine output takes a fresh folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from jangbu.session import checkpoint_root


def storage_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder path that no earlier run used: <root>/jangbu/<kind>/<utc stamp>-<random>."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/jangbu/{kind}/{stamp}-{uuid.uuid4().hex[:10]}"


def clustered(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` rebalanced on ``columns`` before a write partitioned by them.

    Without it every task writes one file into every partition folder whose rows it holds, and rows of one
    company-year come out of an aggregate spread over all shuffle partitions: the file count grows as
    tasks x folders. A rebalance sends each folder's rows to one task, while adaptive execution still splits
    a very large folder (one dominant company) into several tasks of the advisory size and merges small ones.
    """
    return df.hint("rebalance", *[f"`{column}`" for column in columns])


def input_state_dir(spark: SparkSession, kind: str, source: str) -> str:
    """The state folder of a resumable job over the input ``source``: <root>/jangbu/<kind>/<key>, where the
    key is derived from the input path. Reruns over the same input find their earlier state; jobs over
    different inputs never share records, even when company and file names repeat between them."""
    key = hashlib.sha256(source.rstrip("/").encode("utf-8")).hexdigest()[:20]
    return f"{storage_root(spark)}/jangbu/{kind}/{key}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back (cuts the lineage)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = clustered(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
