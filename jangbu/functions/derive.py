"""Derived ledger columns as Spark column expressions (no Python UDFs).

Two families exist because the report tables and the chart data treat odd values differently: the report
tables name unknown evidence codes by their text and fill blank traders, the chart data group unknown codes
as other and keep blank traders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jangbu import schema as S


def source_type(source: Column | str = "source", slip_no: Column | str = "slip_no") -> Column:
    """'카드미반영' for unbooked card uses, else VAT journal when the trimmed slip number is a whole
    integer >= 50000, else plain journal (blank, null, decimal text and junk count as 0)."""
    source, slip_no = _c(source), _c(slip_no)
    number = F.coalesce(F.trim(slip_no).try_cast("bigint"), F.lit(0))
    return (
        F.when(source == F.lit(S.SOURCE_CARD_MISSING), F.lit(S.SOURCE_TYPE_CARD))
        .when(number >= F.lit(S.VAT_SLIP_NO_MIN), F.lit(S.SOURCE_TYPE_VAT))
        .otherwise(F.lit(S.SOURCE_TYPE_PLAIN))
    )


def acct_dt(acct_date: Column | str = "acct_date") -> Column:
    """Accounting date parsed from exactly eight digits yyyyMMdd; anything else (or an impossible day) is null."""
    acct_date = _c(acct_date)
    return F.when(acct_date.rlike(r"^[0-9]{8}$"), F.try_to_date(acct_date, "yyyyMMdd"))


def weekday(dt: Column | str = "acct_dt") -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(_c(dt))


def weekday_name(wd: Column | str = "weekday") -> Column:
    """월..일 for weekday 0..6, null for a null weekday."""
    wd = _c(wd)
    return F.when(wd.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in S.WEEKDAY_NAMES]), wd + F.lit(1)))


def trader_filled(trader: Column | str = "trader") -> Column:
    """Report form: null or '' -> '(미지정)'; any other text unchanged (no trimming)."""
    trader = _c(trader)
    return F.when(trader.isNull() | (trader == F.lit("")), F.lit(S.TRADER_UNSPECIFIED)).otherwise(trader)


def trader_chart(trader: Column | str = "trader") -> Column:
    """Chart form: only null -> '(미지정)'; '' stays a trader of its own."""
    return F.coalesce(_c(trader), F.lit(S.TRADER_UNSPECIFIED))


def _evidence_map() -> Column:
    return F.create_map(*[x for code, name in S.EVIDENCE_NAMES for x in (F.lit(code), F.lit(name))])


def evidence_name(evidence: Column | str = "evidence_type") -> Column:
    """Report form: listed codes by name, other codes as decimal text ('129.0'), null as 'nan'."""
    evidence = _c(evidence)
    return F.coalesce(
        F.element_at(_evidence_map(), evidence),
        evidence.cast("string"),
        F.lit(S.EVIDENCE_NULL_NAME),
    )


def evidence_chart(evidence: Column | str = "evidence_type") -> Column:
    """Chart form: listed codes by name, any other code and null as '기타'."""
    evidence = _c(evidence)
    return F.coalesce(F.element_at(_evidence_map(), evidence), F.lit(S.EVIDENCE_OTHER))


def evidence_order(evidence: Column | str = "evidence_type") -> Column:
    """Position 1..10 of a listed evidence code, null otherwise."""
    return F.nullif(F.array_position(F.array(*[F.lit(c) for c in S.EVIDENCE_CODES]), _c(evidence)), F.lit(0)).cast("int")


def amount_bucket(amount: Column | str = "net_amount") -> Column:
    """Report buckets of |amount|; a null amount counts as 0 (first bucket)."""
    a = F.abs(F.coalesce(_c(amount), F.lit(0)))
    return _buckets(a, S.AMOUNT_BUCKETS)


def amount_bucket_chart(amount: Column | str = "net_amount") -> Column:
    """Chart buckets of |amount|; a null amount falls in the last bucket."""
    amount = _c(amount)
    return F.when(amount.isNull(), F.lit(S.AMOUNT_BUCKETS_CHART[-1])).otherwise(_buckets(F.abs(amount), S.AMOUNT_BUCKETS_CHART))


def _buckets(a: Column, labels: list[str]) -> Column:
    expr = None
    for limit, label in zip(S.AMOUNT_LIMITS, labels):
        expr = F.when(a < F.lit(limit), F.lit(label)) if expr is None else expr.when(a < F.lit(limit), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def is_blank(c: Column | str) -> Column:
    """Null or empty after trimming."""
    c = _c(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def month_int(month: Column | str = "month") -> Column:
    return _c(month).try_cast("int")


def sum0(c: Column | str) -> Column:
    """Sum that is 0, not null, when the group has no non-null value."""
    return F.coalesce(F.sum(_c(c)), F.lit(0)).cast("bigint")


def sum_if(cond: Column, c: Column | str = "net_amount") -> Column:
    return sum0(F.when(cond, _c(c)))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def count_lines() -> Column:
    """Ledger lines of a group; a row of the shared aggregate stands for several."""
    return sum0("lines")


def pct(num: Column, den: Column) -> Column:
    """num / den x 100 as double; null when den is 0 or null."""
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double") * F.lit(100.0))


def with_ledger_columns(ledger: DataFrame) -> DataFrame:
    """Add the derived columns every report uses: source_type, acct_dt, weekday, weekday_name, trader_filled,
    evidence_name, and the counts of a single line: lines (1) and amounts (1 if it has an amount)."""
    return (
        ledger.withColumn("source_type", source_type())
        .withColumn("acct_dt", acct_dt())
        .withColumn("weekday", weekday("acct_dt"))
        .withColumn("weekday_name", weekday_name("weekday"))
        .withColumn("trader_filled", trader_filled())
        .withColumn("evidence_name", evidence_name())
        .withColumn("lines", F.lit(1))
        .withColumn("amounts", F.col("net_amount").isNotNull().cast("int"))
    )


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
