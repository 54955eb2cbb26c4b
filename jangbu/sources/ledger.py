"""The merged ledger: export files, the newest file per company-year and the current rows.

A company-year may have several export files (``result_YYYY_vNN_yyyyMMdd_HHmmss.json``); only the newest
one is current. The newest file is found on a per-file aggregate (one row per file, combined map-side), and
the ledger lines are then kept by a semi join with that small table, so the line table itself is never
shuffled to pick its current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jangbu import schema as S
from jangbu.functions.derive import with_ledger_columns
from jangbu.functions.joins import join_small
from jangbu.sources.tables import LEDGER_ROWS, table_path

# Fixed schema of the merged ledger lines (the export's fields with English names).
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("statement", T.StringType()),
        T.StructField("pl_class", T.StringType()),
        T.StructField("sort_order", T.IntegerType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("evidence_type", T.DoubleType()),
        T.StructField("slip_kind", T.StringType()),
        T.StructField("trader", T.StringType()),
        T.StructField("trader_code", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("net_amount", T.LongType()),
        T.StructField("slip_no", T.StringType()),
        T.StructField("acct_date", T.StringType()),
        T.StructField("input_ts", T.TimestampType()),
        T.StructField("card_status", T.StringType()),
        T.StructField("deduction", T.StringType()),
        T.StructField("biz_cond", T.StringType()),
        T.StructField("biz_cate", T.StringType()),
        T.StructField("send_date", T.StringType()),
        T.StructField("nts_approval", T.StringType()),
        T.StructField("nondeduct_code", T.StringType()),
        T.StructField("remark", T.StringType()),
    ]
)

SCOPE = ["company", "fiscal_year"]
FILE_KEY = ["company", "fiscal_year", "file_name"]


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exported ledger lines, read with the fixed schema."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path(tables_dir, LEDGER_ROWS))


def file_stamp(file_name="file_name"):
    """``yyyyMMdd_HHmmss`` of an export file name ('' when the name does not follow the pattern)."""
    return F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name, S.FILE_NAME_PATTERN, 3)


def file_version(file_name="file_name"):
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, S.FILE_NAME_PATTERN, 2), F.lit("")).try_cast("int")


def export_files(ledger: DataFrame) -> DataFrame:
    """One row per export file: company, fiscal_year, file_name, stamp, version, made_at, lines."""
    return (
        ledger.where(F.col("company").isNotNull() & F.col("file_name").isNotNull())
        .groupBy(*FILE_KEY)
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("stamp", file_stamp())
        .withColumn("version", file_version())
        .withColumn("made_at", F.try_to_timestamp(F.concat("stamp", F.lit(" +0000")), F.lit("yyyyMMdd_HHmmss Z")))
    )


def _file_rank_key():
    # Newest stamp first, then the greater version; the name itself breaks any remaining tie.
    return F.struct(F.col("stamp"), F.coalesce(F.col("version"), F.lit(-1)), F.col("file_name"))


def latest_files(ledger: DataFrame) -> DataFrame:
    """Newest export file per (company, fiscal_year) with its version, stamp time, number of files of the
    pair and its line count."""
    files = export_files(ledger)
    chosen = files.groupBy(*SCOPE).agg(
        F.max_by(F.struct("file_name", "version", "made_at", "lines"), _file_rank_key()).alias("f"),
        F.count(F.lit(1)).alias("files"),
    )
    return chosen.select(
        "company",
        "fiscal_year",
        F.col("f.file_name").alias("file_name"),
        F.col("f.version").alias("version"),
        F.col("f.made_at").alias("made_at"),
        F.col("files").cast("bigint").alias("files"),
        F.col("f.lines").cast("bigint").alias("lines"),
    )


def file_sizes(ledger: DataFrame) -> DataFrame:
    """Lines and total amount of every export file, by which changed data under an old file name is noticed."""
    return ledger.where(F.col("file_name").isNotNull()).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("file_lines"), F.coalesce(F.sum("net_amount"), F.lit(0)).cast("bigint").alias("file_amount")
    )


def ranked_files(ledger: DataFrame) -> DataFrame:
    """Export files with their rank within (company, fiscal_year), 1 = newest. Runs on the per-file table."""
    from pyspark.sql import Window

    w = Window.partitionBy(*SCOPE).orderBy(
        F.col("stamp").desc(), F.coalesce(F.col("version"), F.lit(-1)).desc(), F.col("file_name").desc()
    )
    return export_files(ledger).withColumn("file_rank", F.row_number().over(w))


def current_rows(ledger: DataFrame) -> DataFrame:
    """Lines of the newest file of each (company, fiscal_year); older files' lines never appear."""
    newest = latest_files(ledger).select(*FILE_KEY)
    return join_small(ledger, newest, FILE_KEY, "left_semi")


def current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger lines with the derived report columns (source_type, acct_dt, weekday, weekday_name,
    trader_filled, evidence_name)."""
    return with_ledger_columns(current_rows(read_ledger(spark, tables_dir)))


def version_changes(ledger: DataFrame) -> DataFrame:
    """Line-by-line differences between the two newest files of every company-year that has two or more:
    'added' (only in the newest), 'amount' (net_amount differs, null equal only to null) and 'removed'
    (only in the previous one)."""
    ranked = ranked_files(ledger).where(F.col("file_rank") <= 2).select(*FILE_KEY, "file_rank")
    pairs = ranked.where(F.col("file_rank") == 2).select(*SCOPE)
    two = join_small(ranked, pairs, SCOPE, "left_semi")
    lines = join_small(ledger.select(*FILE_KEY, "row_no", "net_amount"), two, FILE_KEY, "inner")
    new = lines.where(F.col("file_rank") == 1).select(*SCOPE, "row_no", F.col("net_amount").alias("new_amount"), F.lit(True).alias("in_new"))
    old = lines.where(F.col("file_rank") == 2).select(*SCOPE, "row_no", F.col("net_amount").alias("old_amount"), F.lit(True).alias("in_old"))
    both = new.join(old, SCOPE + ["row_no"], "full_outer")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~F.col("new_amount").eqNullSafe(F.col("old_amount")), F.lit("amount"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "company",
            "fiscal_year",
            "row_no",
            "change",
            F.col("old_amount").cast("bigint"),
            F.col("new_amount").cast("bigint"),
        )
    )


# DuckDB SQL of the current rows with the derived report columns, used to check the Spark plans on the same
# tables. A query's check SQL is ``CURRENT_LEDGER_SQL`` followed by its own ``select ... from cur``.
CURRENT_LEDGER_SQL = r"""
with files as (
  select company, fiscal_year, file_name,
         regexp_extract(file_name, '^result_(\d{4})_v(\d+)_(\d{8}_\d{6})\.json$', 3) as stamp,
         try_cast(nullif(regexp_extract(file_name, '^result_(\d{4})_v(\d+)_(\d{8}_\d{6})\.json$', 2), '') as int) as version
  from (select distinct company, fiscal_year, file_name from ledger_rows
        where company is not null and file_name is not null)
), newest as (
  select company, fiscal_year, file_name from (
    select *, row_number() over (partition by company, fiscal_year
                                 order by stamp desc, coalesce(version, -1) desc, file_name desc) as rn
    from files) where rn = 1
), cur0 as (
  select l.*,
    case when l.source = '카드미반영' then '카드미반영'
         when regexp_full_match(trim(l.slip_no), '[+-]?[0-9]+')
              and try_cast(trim(l.slip_no) as bigint) >= 50000 then '분개장(vat)'
         else '분개장(일반)' end as source_type,
    case when regexp_full_match(l.acct_date, '[0-9]{8}')
         then cast(try_strptime(l.acct_date, '%Y%m%d') as date) end as acct_dt,
    case when l.trader is null or l.trader = '' then '(미지정)' else l.trader end as trader_filled,
    case when l.evidence_type is null then 'nan'
         when l.evidence_type = 0 then '수기' when l.evidence_type = 1 then '현금조정'
         when l.evidence_type = 5 then '결산분개' when l.evidence_type = 40 then '원천세'
         when l.evidence_type = 86 then '세금계산서' when l.evidence_type = 87 then '영세율'
         when l.evidence_type = 88 then '카드' when l.evidence_type = 88.5 then '카드미반영'
         when l.evidence_type = 89 then '현금영수증' when l.evidence_type = 90 then '통장자동'
         else cast(l.evidence_type as varchar) end as evidence_name,
    case when l.evidence_type in (0, 1, 5, 40, 86, 87, 88, 88.5, 89, 90)
         then (case when l.evidence_type = 0 then '수기' when l.evidence_type = 1 then '현금조정'
         when l.evidence_type = 5 then '결산분개' when l.evidence_type = 40 then '원천세'
         when l.evidence_type = 86 then '세금계산서' when l.evidence_type = 87 then '영세율'
         when l.evidence_type = 88 then '카드' when l.evidence_type = 88.5 then '카드미반영'
         when l.evidence_type = 89 then '현금영수증' else '통장자동' end)
         else '기타' end as evidence_chart,
    coalesce(l.trader, '(미지정)') as trader_chart,
    cast(l.month as int) as month_int
  from ledger_rows l semi join newest n using (company, fiscal_year, file_name)
), cur as (
  select *, cast(isodow(acct_dt) - 1 as int) as weekday,
         ['월','화','수','목','금','토','일'][isodow(acct_dt)] as weekday_name
  from cur0
)
"""

_FILES_SQL = r"""
with f as (
  select company, fiscal_year, file_name, count(*) as lines,
         regexp_extract(file_name, '^result_(\d{4})_v(\d+)_(\d{8}_\d{6})\.json$', 3) as stamp,
         try_cast(nullif(regexp_extract(file_name, '^result_(\d{4})_v(\d+)_(\d{8}_\d{6})\.json$', 2), '') as int) as version
  from ledger_rows where company is not null and file_name is not null group by all),
rf as (select *, row_number() over (partition by company, fiscal_year
                                    order by stamp desc, coalesce(version, -1) desc, file_name desc) as file_rank,
              count(*) over (partition by company, fiscal_year) as files
       from f)
"""

LATEST_FILES_SQL = _FILES_SQL + """
select company, fiscal_year, file_name, version, strptime(stamp, '%Y%m%d_%H%M%S') as made_at, files, lines
from rf where file_rank = 1
"""

REFRESH_LEDGER_UPSERT_SQL = _FILES_SQL + """
select company, fiscal_year, file_name, lines from rf where file_rank = 1
"""

LEDGER_VERSION_CHANGES_SQL = _FILES_SQL + """,
n as (select l.company, l.fiscal_year, l.row_no, l.net_amount from ledger_rows l
      join rf using (company, fiscal_year, file_name) where rf.file_rank = 1 and rf.files >= 2),
p as (select l.company, l.fiscal_year, l.row_no, l.net_amount from ledger_rows l
      join rf using (company, fiscal_year, file_name) where rf.file_rank = 2)
select coalesce(n.company, p.company) as company, coalesce(n.fiscal_year, p.fiscal_year) as fiscal_year,
       coalesce(n.row_no, p.row_no) as row_no,
       case when p.row_no is null then 'added' when n.row_no is null then 'removed' else 'amount' end as change,
       p.net_amount as old_amount, n.net_amount as new_amount
from n full join p on n.company = p.company and n.fiscal_year = p.fiscal_year and n.row_no = p.row_no
where p.row_no is null or n.row_no is null or n.net_amount is distinct from p.net_amount
"""

LOAD_CURRENT_LEDGER_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, file_name, row_no, source, pl_class, sort_order, account, account_code, evidence_type,
       trader, month, net_amount, slip_no, acct_date, source_type, acct_dt, weekday, weekday_name, trader_filled,
       evidence_name
from cur where row_no is not null
"""

RUN_SUMMARY_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, pl_class, sum(count(*)) over (partition by company, fiscal_year) as rows,
       min(min(month)) over (partition by company, fiscal_year) as min_month,
       max(max(month)) over (partition by company, fiscal_year) as max_month,
       coalesce(sum(net_amount), 0) as class_total, count(*) as class_rows
from cur group by company, fiscal_year, pl_class
"""

RUN_META_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, cast(fiscal_year as varchar) || '년' as period, count(*) as rows,
       max(file_name) as source_file, now() as created_at
from cur group by all
"""
