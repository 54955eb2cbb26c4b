"""Raw exports of the accounting program: the journal, the register of sales and purchase slips, and card uses.

Each kind has a column dictionary that says which header a column gets and of what type it is, and code tables whose names are
stored beside the codes. ``read_raw_export`` reads the delivered JSON files, ``landed`` gives the typed table under its headers, and
``intake`` reports what came in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jangbu import schema as S
from jangbu.functions.derive import acct_dt
from jangbu.sources.sinks import clustered
from jangbu.sources.tables import CARD_SLIPS, JOURNAL_LINES, VAT_SLIPS

COMPANY, YEAR = "회사", "년도"


@dataclass(frozen=True)
class RawExport:
    source: str
    table: str
    file_part: str  # what the names of its files end in
    date: str
    amount: str
    code: str
    columns: tuple[tuple[str, str, str], ...]  # column, header, type
    # Names stored beside codes: code column, header of the name, names by code.
    names: tuple[tuple[str, str, dict[int, str]], ...]


JOURNAL = RawExport(
    "분개장", JOURNAL_LINES, "분개장", "da_date", "mn_bungae1", "no_exter2",
    (
        ("key_acctit", "데이터키", "bigint"), ("da_date", "회계일자", "string"), ("no_acct", "전표번호", "int"), ("sq_line", "행번호", "int"),
        ("cd_acctit", "계정코드", "string"), ("nm_acctit", "계정과목", "string"), ("key_gr", "계정분류", "int"),
        ("nm_gubun_bungae", "분개구분", "string"), ("ty_gubn", "차대구분코드", "int"), ("mn_bungae1", "차변금액", "bigint"),
        ("mn_bungae2", "대변금액", "bigint"), ("no_exter2", "증빙유형", "int"), ("nm_trade", "거래처명", "string"), ("cd_trade", "거래처코드", "string"),
        ("nm_remark", "적요", "string"), ("nm_yuh", "전표유형구분", "string"), ("dt_insert", "입력일시", "timestamp"),
    ),
    (("no_exter2", "증빙유형명", S.JOURNAL_EVIDENCE_NAMES), ("ty_gubn", "차대구분", S.DEBIT_CREDIT_NAMES)),
)
SLIPS = RawExport(
    "매입매출", VAT_SLIPS, "매입매출전표입력", "da_date", "mn_sum", "ty_mth2",
    (
        ("sq_vat", "반영순서", "bigint"), ("da_date", "거래일자", "string"), ("no_acct", "전표번호", "int"), ("ty_mth", "매입매출구분", "int"),
        ("ty_mth2", "유형코드", "int"), ("nm_trade", "거래처명", "string"), ("cd_trade", "거래처코드", "string"), ("no_bisocial", "사업자등록번호", "string"),
        ("mn_mnam", "공급가액", "bigint"), ("mn_vat", "부가세", "bigint"), ("mn_sum", "합계금액", "bigint"), ("dt_send", "전송일자", "string"),
        ("no_ntsappr", "국세청승인번호", "string"), ("nm_good", "품명", "string"), ("cd_notdedct", "불공제사유코드", "string"),
    ),
    (("ty_mth", "매입매출", S.SLIP_SIDE_NAMES), ("ty_mth2", "유형", {code: name for code, name, _, _ in S.VAT_SLIP_TYPES})),
)
CARDS = RawExport(
    "신용카드", CARD_SLIPS, "자동전표-신카-국세청", "da_sbook", "mn_total", "ty_jungstat",
    (
        ("sq_sbook", "전표번호", "bigint"), ("da_sbook", "거래일자", "string"), ("nm_trade", "거래처명", "string"), ("bisocial_no", "사업자번호", "string"),
        ("mn_total", "총금액", "bigint"), ("mn_mnam", "공급가액", "bigint"), ("mn_vat", "부가세", "bigint"), ("freetax", "면세여부", "int"),
        ("ty_jungstat", "전표상태코드", "int"), ("ty_gongjea", "공제구분코드", "int"), ("cd_acctit_cha", "차변_계정코드", "string"),
        ("nm_acctit_cha", "계정과목명_차변", "string"), ("cd_acctit_dae", "대변_계정코드", "string"), ("nm_acctit_dae", "계정과목명_대변", "string"),
        ("nm_ctrade", "카드사이름", "string"), ("bizcond", "업태", "string"), ("bizcate", "업종", "string"),
    ),
    (("ty_jungstat", "전표상태", dict(S.CARD_STATUS_LABELS)), ("ty_gongjea", "공제구분", dict(S.DEDUCTION_LABELS))),
)
RAW_EXPORTS = [JOURNAL, SLIPS, CARDS]


def named(code: str | Column, names: dict[int, object]) -> Column:
    """What ``names`` has for the code; null for other codes and null."""
    code = F.col(code) if isinstance(code, str) else code
    return F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), code)


def read_raw_export(spark: SparkSession, folder: str, kind: RawExport) -> DataFrame:
    """Rows of the newest file of ``kind`` for each company under ``folder``, with the company and the kind's columns.

    Files are named ``<company>/<time>_..._<kind>.json`` and hold ``{"tot": n, "data": [row, ...]}``. Every value is read as
    text, so numbers and strings may change between files; what doesn't fit the column's type becomes null. Only the newest files are
    opened; their paths are on the driver anyway when Spark reads them."""
    pattern = f"{folder.rstrip('/')}/*/*_{kind.file_part}.json"
    files = spark.read.format("binaryFile").load(pattern).select("path")
    newest = files.groupBy(F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).agg(F.max("path").alias("path"))
    line = T.StructType([T.StructField(column, T.StringType()) for column, _, _ in kind.columns])
    envelope = T.StructType([T.StructField("tot", T.LongType()), T.StructField("data", T.ArrayType(line))])
    raw = spark.read.schema(envelope).option("multiLine", True).json([row.path for row in newest.select("path").collect()])
    company = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), r"([^/]+)/[^/]+$", 1)
    rows = raw.select(company.alias("company"), F.explode("data").alias("row"))

    def typed(column: str, kind: str) -> Column:
        text = F.trim(F.col("row")[column])
        if kind == "timestamp":  # the exports' times are UTC
            return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
        if kind == "string":
            return F.col("row")[column]
        return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))

    return rows.select("company", *[typed(column, type_).alias(column) for column, _, type_ in kind.columns])


def fiscal_year(kind: RawExport) -> Column:
    """Year of the row's date; null unless that is a valid yyyyMMdd date."""
    return F.year(acct_dt(kind.date)).alias("fiscal_year")


def landed(rows: DataFrame, kind: RawExport) -> DataFrame:
    """``rows`` as the typed table of ``kind``: company and year, all columns under their headers, and the codes' names. Slips also
    get the VAT rate of their type in percent (null: exempt) and whether the VAT of a purchase is deductible."""
    columns = [F.col(column).cast(type_).alias(header) for column, header, type_ in kind.columns]
    names = [named(column, by_code).alias(header) for column, header, by_code in kind.names]
    if kind is SLIPS:
        names.append(named("ty_mth2", {code: rate for code, _, rate, _ in S.VAT_SLIP_TYPES if rate is not None}).alias("부가세율"))
        names.append(named("ty_mth2", {code: yes for code, _, _, yes in S.VAT_SLIP_TYPES if yes is not None}).alias("공제여부"))
    return rows.select(F.col("company").alias(COMPANY), fiscal_year(kind).alias(YEAR), *columns, *names)


def land(rows: DataFrame, kind: RawExport, out: str) -> None:
    """Write the table of ``kind`` to ``out/<source>`` by company and year; rows without a valid date go to ``out/_quarantine/<source>``."""
    table = landed(rows, kind)
    clustered(table.where(F.col(YEAR).isNotNull()), [COMPANY, YEAR]).write.partitionBy(COMPANY, YEAR).parquet(f"{out}/{kind.source}")
    table.where(F.col(YEAR).isNull()).write.parquet(f"{out}/_quarantine/{kind.source}")


def intake(rows: DataFrame, kind: RawExport) -> DataFrame:
    """What came in of ``kind``, quarantined rows included: lines and amount per company, fiscal year and code."""
    code = F.col(kind.code).cast("int")
    sums = rows.groupBy("company", fiscal_year(kind), code.alias("code")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(kind.amount), F.lit(0)).cast("bigint").alias("amount")
    )
    names = {column: by_code for column, _, by_code in kind.names}[kind.code]
    return sums.select(F.lit(kind.source).alias("source"), "company", "fiscal_year", "code", named("code", names).alias("label"), "lines", "amount")


def _values(names: dict[int, str]) -> str:
    return ", ".join(f"({code}, '{name}')" for code, name in names.items())


LAND_RAW_EXPORTS_SQL = " union all ".join(
    f"""
select '{kind.source}' as source, company, year(cast(case when regexp_full_match({kind.date}, '[0-9]{{8}}') then try_strptime({kind.date}, '%Y%m%d') end as date)) as fiscal_year,
       {kind.code} as code, any_value(n.name) as label, count(*) as lines, coalesce(sum({kind.amount}), 0) as amount
from {kind.table} left join (values {_values({c: n for column, _, names in kind.names if column == kind.code for c, n in names.items()})}) n(c, name) on n.c = {kind.code}
group by all"""
    for kind in RAW_EXPORTS
)
