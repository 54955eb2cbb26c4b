"""Ledger export files as delivered: ``<company>/result_YYYY_vNN_yyyyMMdd_HHmmss.json``, each a JSON envelope
``{"tot": n, "data": [line, ...]}`` whose lines carry Korean header names.

``read_exports`` turns any set of such files into ledger lines with the fixed ledger schema: the company is
the folder name, the file name is kept (it decides which file is current), and ``row_no`` is the line's
position in its file. Every field is read as text first, so a field that is a number in one file and a
string in another (slip numbers, codes) reads alike, and then cast with ``try_cast``; a value that does not
parse becomes null instead of failing the job.

A JSON array is not splittable, so each file is parsed by one task; an export file holds one company-year,
which bounds the work per task. Read the exports once and land them as Parquet with ``land_exports``; the
reports then read the Parquet table, which splits, prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jangbu.sources.ledger import LEDGER_SCHEMA

# Header of each field in the export lines and the ledger column it fills.
EXPORT_HEADERS = [
    ("데이터소스", "source"),
    ("손익/재무구분", "statement"),
    ("손익분류", "pl_class"),
    ("정렬순서", "sort_order"),
    ("계정과목", "account"),
    ("계정코드", "account_code"),
    ("증빙유형", "evidence_type"),
    ("전표유형구분", "slip_kind"),
    ("거래처명", "trader"),
    ("거래처코드", "trader_code"),
    ("월", "month"),
    ("년도", "fiscal_year"),
    ("순액", "net_amount"),
    ("전표번호", "slip_no"),
    ("회계일자", "acct_date"),
    ("입력일시", "input_ts"),
    ("전표상태", "card_status"),
    ("공제구분", "deduction"),
    ("업태", "biz_cond"),
    ("업종", "biz_cate"),
    ("전송일자", "send_date"),
    ("국세청승인번호", "nts_approval"),
    ("불공제사유코드", "nondeduct_code"),
    ("적요", "remark"),
]

_LINE = T.StructType([T.StructField(header, T.StringType()) for header, _ in EXPORT_HEADERS])
ENVELOPE_SCHEMA = T.StructType([T.StructField("tot", T.LongType()), T.StructField("data", T.ArrayType(_LINE))])

_TYPES = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}


def _typed(text, name: str):
    kind = _TYPES[name]
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampType):
        return F.coalesce(
            # The exports' times are UTC, whatever the session's time zone.
            F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
            F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss Z")),
            F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyyMMddHHmmss Z")),
        )
    if isinstance(kind, (T.IntegerType, T.LongType)):
        # Whole numbers may arrive as "2024" or as 2024.0.
        return F.coalesce(F.trim(text).try_cast(kind), F.trim(text).try_cast("double").try_cast(kind))
    return F.trim(text).try_cast(kind)


def read_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Ledger lines of the export files at ``paths`` (files, folders or globs), in the ledger schema."""
    raw = spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True).json(paths)
    path = F.url_decode(F.col("_metadata.file_path"))
    lines = raw.select(
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("company"),
        F.regexp_extract(path, r"([^/]+)$", 1).alias("file_name"),
        F.posexplode("data").alias("row_no", "line"),
    )
    header_of = {column: header for header, column in EXPORT_HEADERS}
    year_in_name = F.regexp_extract(F.col("file_name"), r"^result_(\d{4})_", 1).try_cast("int")
    columns = []
    for field in LEDGER_SCHEMA.fields:
        name = field.name
        if name in ("company", "file_name"):
            columns.append(F.col(name))
        elif name == "row_no":
            columns.append(F.col("row_no").cast("bigint").alias(name))
        elif name == "fiscal_year":
            columns.append(F.coalesce(_typed(F.col("line")[header_of[name]], name), year_in_name).alias(name))
        else:
            columns.append(_typed(F.col("line")[header_of[name]], name).alias(name))
    return lines.select(*columns)


def land_exports(spark: SparkSession, paths: str | list[str], out: str) -> DataFrame:
    """Read the export files once and write them as the Parquet ledger table ``out``. Each file is a partition
    of its own, so landing one again replaces just its lines, and earlier and later versions of a company-year
    stay whatever order they come in. Returns the table as stored."""
    lines = read_exports(spark, paths).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    lines.partitionBy("company", "fiscal_year", "file_name").parquet(out)
    return spark.read.schema(LEDGER_SCHEMA).parquet(out).select(*LEDGER_SCHEMA.fieldNames())
