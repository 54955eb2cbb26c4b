"""Every version of every ledger line with the time it was valid, so that a report can be repeated as it stood on an earlier day.

The export files of a company-year follow each other by the time in their names. A line keeps its version as long as all its
columns stay the same from file to file; a line that is missing from a file starts a new version when it returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jangbu.functions.joins import join_small
from jangbu.sources.ledger import FILE_KEY, LEDGER_SCHEMA, SCOPE, export_files
from jangbu.sources.sinks import clustered

LINE_KEY = [*SCOPE, "row_no"]
# What two versions of a line can differ in.
CONTENT = [name for name in LEDGER_SCHEMA.names if name not in (*FILE_KEY, "row_no")]


def file_order(ledger: DataFrame) -> DataFrame:
    """Export files with their place in the order of their company-year, their time and that of the next file. Of files with the
    same time only the highest version counts."""
    newest = Window.partitionBy(*SCOPE, "made_at").orderBy(F.desc_nulls_last("version"), F.desc("file_name"))
    files = export_files(ledger).where("made_at is not null").withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    order = Window.partitionBy(*SCOPE).orderBy("made_at")
    return files.select(*FILE_KEY, F.row_number().over(order).alias("_file"), "made_at", F.lead("made_at").over(order).alias("_next"))


def ledger_history(ledger: DataFrame) -> DataFrame:
    """One row for each version of a line: all ledger columns but the file's name, valid_from and valid_to (null: still valid).

    A line meets only its own versions, so the size of a company doesn't matter."""
    lines = join_small(ledger, file_order(ledger), FILE_KEY).select(*LINE_KEY, F.struct(*CONTENT).alias("_line"), "_file", "made_at", "_next")
    along = Window.partitionBy(*LINE_KEY).orderBy("_file")
    before = F.lag(F.struct("_file", "_line")).over(along)
    stays = (before["_file"] >= F.col("_file") - 1) & before["_line"].eqNullSafe(F.col("_line"))
    versions = lines.withColumn("_new", (~F.coalesce(stays, F.lit(False))).cast("int")).withColumn("_version", F.sum("_new").over(along))
    return (
        versions.groupBy(*LINE_KEY, "_version")
        .agg(F.first("_line").alias("_line"), F.min("made_at").alias("valid_from"), F.max_by("_next", "_file").alias("valid_to"))
        .select(*LINE_KEY, "_line.*", "valid_from", "valid_to")
    )


def store_history(ledger: DataFrame, path: str, changed: DataFrame | None = None) -> None:
    """Write the history to ``path`` by company and year. With ``changed`` (company, fiscal_year), only these are written anew and
    all others stay; the order in which files arrive makes no difference."""
    some = ledger if changed is None else join_small(ledger, changed.select(*SCOPE).distinct(), SCOPE, "left_semi")
    rows = clustered(ledger_history(some), SCOPE)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SCOPE).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history. Its columns are stated, since company names made of digits would else be read as numbers."""
    types = {field.name: field.dataType.simpleString() for field in LEDGER_SCHEMA}
    columns = [f"{name} {types[name]}" for name in (*LINE_KEY, *CONTENT)]
    return spark.read.schema(", ".join([*columns, "valid_from timestamp", "valid_to timestamp"])).parquet(path)


def ledger_as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The ledger lines that were current at ``time``, on which every report can run."""
    at = F.lit(time)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


LEDGER_HISTORY_SQL = rf"""
with n as (
  select distinct company, fiscal_year, file_name, try_cast(regexp_extract(file_name, '_v(\d+)_', 1) as int) as version,
         try_strptime(regexp_extract(file_name, '(\d{{8}}_\d{{6}})\.json$', 1), '%Y%m%d_%H%M%S') as made_at
  from ledger_rows where company is not null),
k as (select * from n where made_at is not null qualify row_number() over (partition by company, fiscal_year, made_at order by version desc, file_name desc) = 1),
f as (select *, row_number() over (partition by company, fiscal_year order by made_at) as place from k),
l as (
  select company, fiscal_year, row_no, place, made_at, account, trader, net_amount, row({", ".join(CONTENT)}) as line
  from ledger_rows join f using (company, fiscal_year, file_name)),
s as (
  select *, coalesce(lag(place) over w >= place - 1 and lag(line) over w is not distinct from line, false) as stays from l
  window w as (partition by company, fiscal_year, row_no order by place)),
v as (select *, count(*) filter (where not stays) over (partition by company, fiscal_year, row_no order by place rows unbounded preceding) as version from s),
g as (
  select company, fiscal_year, row_no, version, min(made_at) as valid_from, max(place) as last, any_value(account) as account, any_value(trader) as trader,
         any_value(net_amount) as net_amount
  from v group by all)
select g.company, g.fiscal_year, row_no, valid_from, f.made_at as valid_to, account, trader, net_amount
from g left join f on f.company = g.company and f.fiscal_year = g.fiscal_year and f.place = g.last + 1
"""
