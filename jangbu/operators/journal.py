"""Raw journal operators: cleaning and classification, the monthly income statement, checks against the
annual statement, slip counts, company type, VAT-slip attachment.

A slip is (company, da_date, no_acct). Slip-level facts are hash aggregates keyed by the slip (a
high-cardinality key that spreads evenly even when one company dominates), and per-company results are
aggregates of those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import is_blank, pct, sum0, sum_if

SLIP_KEY = ["company", "da_date", "no_acct"]
DEBIT, CREDIT = "mn_bungae1", "mn_bungae2"


def prefix3(col: str = "cd_acctit") -> Column:
    return F.substring(F.col(col), 1, 3)


def is_inventory(col: str = "cd_acctit") -> Column:
    """Inventory accounts: code prefixes 146-159 and 162-172."""
    return F.coalesce(prefix3(col).isin(S.INVENTORY_PREFIXES), F.lit(False))


def fiscal_year_of(date_col: str) -> Column:
    return F.substring(F.col(date_col), 1, 4).try_cast("int")


def month_of(date_col: str) -> Column:
    return F.substring(F.col(date_col), 5, 2).try_cast("int")


def slip_type(no_acct: str = "no_acct") -> Column:
    return F.when(F.col(no_acct) >= F.lit(S.VAT_SLIP_NO_MIN), F.lit(S.SLIP_TYPE_VAT)).otherwise(F.lit(S.SLIP_TYPE_PLAIN))


def exclude_closing(journal: DataFrame) -> DataFrame:
    """Drop closing/transfer lines (evidence 7, 27) and inventory-closing credits (evidence 5 on an
    inventory account with a credit amount)."""
    ev = F.col("no_exter2")
    drop = F.coalesce(ev.isin(S.JOURNAL_DROP_EVIDENCE), F.lit(False)) | (
        F.coalesce(ev == F.lit(S.JOURNAL_INVENTORY_CLOSING), F.lit(False)) & is_inventory() & (F.col(CREDIT) > 0)
    )
    return journal.where(~drop)


def _class_by_group() -> tuple[Column, Column, Column]:
    """(statement, pl_class, sort_order) from key_gr, inventory lines as cost of sales."""
    kg = F.col("key_gr")
    pl_class = F.when(is_inventory(), F.lit(S.CLASS_COST))
    order = F.when(is_inventory(), F.lit(2))
    for group, name, rank in S.KEY_GROUP_CLASSES:
        pl_class = pl_class.when(kg == F.lit(group), F.lit(name))
        order = order.when(kg == F.lit(group), F.lit(rank))
    pl_groups = [g for g, _, _ in S.KEY_GROUP_CLASSES]
    statement = (
        F.when(is_inventory() | kg.isin(pl_groups), F.lit("PL"))
        .when(kg.isin(S.BALANCE_SHEET_GROUPS), F.lit("BS"))
    )
    return statement, pl_class, order.cast("int")


def _cost_code() -> Column:
    code = F.lit(None).cast("string")
    for prefix, cost in reversed(S.INVENTORY_COST_CODES):
        code = F.when(prefix3() == F.lit(prefix), F.lit(cost)).otherwise(code)
    return F.when(is_inventory(), code)


def _signed_amount(pl_class: Column) -> Column:
    credit_side = F.coalesce(pl_class.isin([S.CLASS_REVENUE, S.CLASS_NONOP_INCOME]), F.lit(False))
    return F.when(credit_side, F.col(CREDIT) - F.col(DEBIT)).otherwise(F.col(DEBIT) - F.col(CREDIT)).cast("bigint")


def classified(journal: DataFrame) -> DataFrame:
    """Cleaned journal lines with all their columns plus fiscal_year, month, cost_code, statement,
    pl_class, sort_order, net_amount, slip_type and cluster."""
    statement, pl_class, order = _class_by_group()
    return (
        exclude_closing(journal)
        .withColumn("fiscal_year", fiscal_year_of("da_date"))
        .withColumn("month", month_of("da_date"))
        .withColumn("cost_code", _cost_code())
        .withColumn("statement", statement)
        .withColumn("pl_class", pl_class)
        .withColumn("sort_order", order)
        .withColumn("net_amount", _signed_amount(F.col("pl_class")))
        .withColumn("slip_type", slip_type())
        .withColumn(
            "cluster",
            F.concat(F.coalesce(F.col("no_exter2").cast("string"), F.lit(S.EVIDENCE_NULL_NAME)), F.lit("_"), F.col("slip_type")),
        )
    )


CLASSIFIED_COLUMNS = [
    "key_acctit", "company", "fiscal_year", "month", "da_date", "no_acct", "cd_acctit", "cost_code", "statement",
    "pl_class", "sort_order", "net_amount", "slip_type", "cluster",
]


def classify_journal(journal: DataFrame) -> DataFrame:
    """Cleaned journal lines classified as P&L or balance sheet, inventory purchases costed at once."""
    return classified(journal).select(*CLASSIFIED_COLUMNS)


def _is_sales() -> Column:
    return F.col("cd_acctit").startswith("4") & ~prefix3().isin(S.COST_PREFIXES)


def statement_monthly_pl(journal: DataFrame) -> DataFrame:
    """Monthly income statement from the cleaned journal, inventory purchases costed at once."""
    d, c = F.col(DEBIT), F.col(CREDIT)
    kg = F.col("key_gr")
    agg = (
        exclude_closing(journal)
        .groupBy("company", fiscal_year_of("da_date").alias("fiscal_year"), month_of("da_date").alias("month"))
        .agg(
            sum_if(_is_sales(), c - d).alias("sales"),
            sum_if(is_inventory(), d).alias("cost"),
            sum_if(F.col("cd_acctit").startswith("8"), d - c).alias("expense"),
            sum_if(kg == F.lit(20), c - d).alias("non_op_income"),
            sum_if(kg == F.lit(21), d - c).alias("non_op_expense"),
        )
    )
    gross = F.col("sales") - F.col("cost")
    operating = gross - F.col("expense")
    return agg.select(
        "company", "fiscal_year", "month", "sales", "cost", "expense",
        gross.alias("gross_profit"), operating.alias("operating_profit"),
        "non_op_income", "non_op_expense",
        (operating + F.col("non_op_income") - F.col("non_op_expense")).alias("net_profit"),
    )


def income_verification(journal: DataFrame, income_items: DataFrame, tolerance: int = S.STATEMENT_TOLERANCE) -> DataFrame:
    """Annual statement against journal totals for the five P&L items; |diff| <= ``tolerance`` is 'ok',
    other cost-of-sales gaps are 'inventory', the rest 'mismatch'."""
    d, c = F.col(DEBIT), F.col(CREDIT)
    kg = F.col("key_gr")
    j = (
        exclude_closing(journal)
        .groupBy("company", fiscal_year_of("da_date").alias("fiscal_year"))
        .agg(
            sum_if(_is_sales(), c - d).alias(S.CLASS_REVENUE),
            sum_if(prefix3().isin(S.COST_PREFIXES), d - c).alias(S.CLASS_COST),
            sum_if(F.col("cd_acctit").startswith("8"), d - c).alias(S.CLASS_EXPENSE),
            sum_if(kg == F.lit(20), c - d).alias(S.CLASS_NONOP_INCOME),
            sum_if(kg == F.lit(21), d - c).alias(S.CLASS_NONOP_EXPENSE),
        )
    )
    items = F.array(*[F.struct(F.lit(name).alias("item"), F.col(name).alias("journal")) for name, _ in S.INCOME_ITEM_ORDER])
    j_long = j.select("company", "fiscal_year", F.inline(items))
    order_to_item = F.lit(None).cast("string")
    for name, order in reversed(S.INCOME_ITEM_ORDER):
        order_to_item = F.when(F.col("ord_lcate") == F.lit(order), F.lit(name)).otherwise(order_to_item)
    st = (
        income_items
        .withColumn("item", order_to_item)
        .where(F.col("item").isNotNull())
        .groupBy("company", "fiscal_year", "item")
        .agg(sum0("mn_total2").alias("statement"))
    )
    pairs = j.select("company", "fiscal_year").unionByName(st.select("company", "fiscal_year")).distinct()
    grid = pairs.select("company", "fiscal_year", F.explode(F.array(*[F.lit(n) for n, _ in S.INCOME_ITEM_ORDER])).alias("item"))
    out = grid.join(j_long, ["company", "fiscal_year", "item"], "left").join(st, ["company", "fiscal_year", "item"], "left")
    statement = F.coalesce(F.col("statement"), F.lit(0)).cast("bigint")
    journal_v = F.coalesce(F.col("journal"), F.lit(0)).cast("bigint")
    diff = statement - journal_v
    status = (
        F.when(F.abs(diff) <= F.lit(tolerance), F.lit("ok"))
        .when(F.col("item") == F.lit(S.CLASS_COST), F.lit("inventory"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select("company", "fiscal_year", "item", statement.alias("statement"), journal_v.alias("journal"),
                      diff.alias("diff"), status.alias("status"))


def inventory_check(journal: DataFrame, income_items: DataFrame, tolerance: int = S.STATEMENT_TOLERANCE) -> DataFrame:
    """Purchases minus inventory increase (all journal lines) against the statement's cost of sales."""
    d, c = F.col(DEBIT), F.col(CREDIT)
    j = journal.groupBy("company", fiscal_year_of("da_date").alias("fiscal_year")).agg(
        sum_if(is_inventory(), d).alias("purchases"), sum_if(is_inventory(), c).alias("transfers")
    )
    st = (
        income_items
        .where(F.col("ord_lcate") == F.lit("020"))
        .groupBy("company", "fiscal_year")
        .agg(sum0("mn_total2").alias("_st"))
    )
    out = j.join(st, ["company", "fiscal_year"], "left")
    increase = F.col("purchases") - F.col("transfers")
    implied = F.col("purchases") - increase
    statement_cost = F.coalesce(F.col("_st"), F.lit(0)).cast("bigint")
    diff = statement_cost - implied
    return out.select(
        "company", "fiscal_year", "purchases", "transfers", increase.alias("inventory_increase"),
        implied.alias("implied_cost"), statement_cost.alias("statement_cost"), diff.alias("diff"),
        (F.abs(diff) <= F.lit(tolerance)).alias("ok"),
    )


def slip_count(journal: DataFrame) -> DataFrame:
    """Distinct slips and lines per company, year, evidence code (null its own group) and slip type."""
    lines = journal.groupBy(
        "company", fiscal_year_of("da_date").alias("fiscal_year"), "no_exter2", slip_type().alias("slip_type"), "da_date", "no_acct"
    ).agg(F.count(F.lit(1)).alias("_lines"))
    return lines.groupBy("company", "fiscal_year", "no_exter2", "slip_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("slips"), F.sum("_lines").cast("bigint").alias("lines")
    )


def company_type(journal: DataFrame) -> DataFrame:
    """Company type per company-year by the share of slips carrying evidence 90, 88 and 86."""
    ev = F.col("no_exter2")
    slips = journal.groupBy("company", fiscal_year_of("da_date").alias("fiscal_year"), "da_date", "no_acct").agg(
        *[F.max(F.coalesce(ev == F.lit(code), F.lit(False)).cast("int")).alias(f"_h{code}") for code, _, _ in S.COMPANY_TYPES]
    )
    agg = slips.groupBy("company", "fiscal_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("slips"),
        *[F.sum(f"_h{code}").alias(f"_n{code}") for code, _, _ in S.COMPANY_TYPES],
    )
    shares = [pct(F.col(f"_n{code}"), F.col("slips")).alias(f"share_{code}") for code, _, _ in S.COMPANY_TYPES]
    agg = agg.select("company", "fiscal_year", "slips", *shares)
    kind = F.lit(None).cast("string")
    for code, limit, name in reversed(S.COMPANY_TYPES):
        kind = F.when(F.col(f"share_{code}") >= F.lit(limit), F.lit(name)).otherwise(kind)
    return agg.select("company", "fiscal_year", "slips", "share_90", "share_88", "share_86", kind.alias("company_type"))


def company_profile(companies: DataFrame, journal: DataFrame) -> DataFrame:
    """Company registration fields per fiscal year with journal lines (fiscal_year null when none), with
    the kind (personal / corporate) and the company type of that year."""
    types = company_type(journal).select("company", "fiscal_year", "company_type")
    kind = F.lit(None).cast("string")
    for code, name in reversed(S.COMPANY_KIND):
        kind = F.when(F.col("yn_private") == F.lit(code), F.lit(name)).otherwise(kind)
    return companies.join(types, "company", "left").select(
        "company", "fiscal_year", "nm_ceo", "nm_upte", "nm_item", "no_saup", "yn_private",
        kind.alias("company_kind"), "nm_bank", "nm_taxoffcom", "company_type",
    )


def _label(col: str, labels: list[tuple[int, str]]) -> Column:
    return F.element_at(F.create_map(*[x for code, name in labels for x in (F.lit(code), F.lit(name))]), F.col(col))


def card_unreflected(card_slips: DataFrame) -> DataFrame:
    """Card uses not booked in the journal (status 1, 3, 4, 5) as merged-ledger rows with evidence 88.5."""
    cards = card_slips.where(F.col("ty_jungstat").isin(S.CARD_UNBOOKED_STATUSES))
    return cards.select(
        "sq_sbook",
        "company",
        fiscal_year_of("da_sbook").alias("fiscal_year"),
        F.substring(F.col("da_sbook"), 5, 2).alias("month"),
        F.lit(S.SOURCE_CARD_MISSING).alias("source"),
        F.lit(S.SOURCE_CARD_MISSING).alias("pl_class"),
        F.lit(99).alias("sort_order"),
        F.lit(S.EV_CARD_MISSING).alias("evidence_type"),
        F.col("nm_acctit_cha").alias("account"),
        F.col("cd_acctit_cha").alias("account_code"),
        F.col("nm_trade").alias("trader"),
        F.col("da_sbook").alias("acct_date"),
        F.col("mn_total").cast("bigint").alias("net_amount"),
        _label("ty_jungstat", S.CARD_STATUS_LABELS).alias("card_status"),
        _label("ty_gongjea", S.DEDUCTION_LABELS).alias("deduction"),
        F.col("bizcond").alias("biz_cond"),
        F.col("bizcate").alias("biz_cate"),
    )


VAT_FIELDS = ["ty_mth", "ty_mth2", "no_bisocial", "mn_mnam", "mn_vat", "mn_sum", "dt_send", "no_ntsappr", "cd_notdedct"]


def vat_slip_per_key(vat_slips: DataFrame) -> DataFrame:
    """One row per slip key: the register row with the lowest sq_vat and the number of rows (a slip
    exported twice has two)."""
    w = Window.partitionBy(*SLIP_KEY).orderBy(F.col("sq_vat").asc())
    return (
        vat_slips.select(*SLIP_KEY, "sq_vat", *VAT_FIELDS)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("sp_count", F.count(F.lit(1)).over(Window.partitionBy(*SLIP_KEY)).cast("bigint"))
        .where(F.col("_rn") == 1)
        .drop("_rn", "sq_vat")
    )


def attach_vat_slips(journal: DataFrame, vat_slips: DataFrame) -> DataFrame:
    """Every journal line with the fields of its sales/purchase slip (lowest sq_vat when exported twice)."""
    per_key = vat_slip_per_key(vat_slips)
    out = journal.select("key_acctit", *SLIP_KEY).join(per_key, SLIP_KEY, "left")
    e = ~(is_blank("dt_send") & is_blank("no_ntsappr"))
    return out.select(
        "key_acctit", *SLIP_KEY, F.coalesce(F.col("sp_count"), F.lit(0)).cast("bigint").alias("sp_count"), *VAT_FIELDS,
        F.when(e, F.lit("Y")).otherwise(F.lit("N")).alias("e_invoice"),
    )


def journal_balance_check(journal: DataFrame) -> DataFrame:
    """Slips whose debits and credits differ, or with lines posted twice (equal in every column but
    key_acctit): debit, credit, lines and the number of repeated lines."""
    content = [c for c in journal.columns if c != "key_acctit"]
    groups = journal.groupBy(*content).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    slips = groups.groupBy(*SLIP_KEY).agg(
        F.sum(F.col(DEBIT) * c).cast("bigint").alias("debit"),
        F.sum(F.col(CREDIT) * c).cast("bigint").alias("credit"),
        F.sum(c).cast("bigint").alias("lines"),
        F.sum(c - F.lit(1)).cast("bigint").alias("repeated_lines"),
    )
    return slips.where((F.col("debit") != F.col("credit")) | (F.col("repeated_lines") > 0))


def account_movements(journal: DataFrame) -> DataFrame:
    """Trial balance of the year's movements: per company, fiscal year and account, the debit and credit
    totals of every posting, the net debit (debit - credit), the part of that net booked by closing
    transfers (evidence 7, 27), and the number of lines and slips.

    All postings count, closing transfers and lines posted twice included, since a trial balance lists the
    book as it stands (``journal_balance_check`` reports the repeats). ``statement`` comes from the account
    group alone (BS for groups 1 and 3-13, PL for 14-21): inventory stays a balance-sheet account here. The
    tables carry no opening balances, so the closing balance of a balance-sheet account is its opening
    balance plus ``net_debit``.

    Lines are first summed per slip and account (a high-cardinality key that spreads evenly), then per
    account; both aggregates combine map-side, so one very large company never lands whole in one task.
    Both carry numbers only, so they run as hash aggregates; the account name (the greatest one booked) is
    picked from the distinct (account, name) pairs, a table about as small as the result, so no step sorts
    the journal lines.
    """
    year = fiscal_year_of("da_date").alias("fiscal_year")
    debit = F.coalesce(F.col(DEBIT), F.lit(0))
    credit = F.coalesce(F.col(CREDIT), F.lit(0))
    closing = F.coalesce(F.col("no_exter2").isin(S.JOURNAL_DROP_EVIDENCE), F.lit(False))
    per_slip = journal.groupBy("company", year, "cd_acctit", "da_date", "no_acct").agg(
        F.max("key_gr").alias("_group"),
        F.sum(debit).alias("_debit"),
        F.sum(credit).alias("_credit"),
        F.sum(F.when(closing, debit - credit).otherwise(F.lit(0))).alias("_closing"),
        F.count(F.lit(1)).alias("_lines"),
    )
    accounts = per_slip.groupBy("company", "fiscal_year", "cd_acctit").agg(
        F.max("_group").alias("key_gr"),
        F.sum("_debit").cast("bigint").alias("debit"),
        F.sum("_credit").cast("bigint").alias("credit"),
        F.sum("_closing").cast("bigint").alias("closing_net"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("slips"),
    )
    names = (
        journal.select("company", year, "cd_acctit", "nm_acctit")
        .where(F.col("nm_acctit").isNotNull())
        .distinct()
        .withColumn(
            "_r",
            F.row_number().over(Window.partitionBy("company", "fiscal_year", "cd_acctit").orderBy(F.col("nm_acctit").desc())),
        )
        .where(F.col("_r") == 1)
        .select(*[F.col(k).alias(f"_n_{k}") for k in ("company", "fiscal_year", "cd_acctit")], "nm_acctit")
    )
    kg = F.col("key_gr")
    statement = (
        F.when(kg.isin([g for g, _, _ in S.KEY_GROUP_CLASSES]), F.lit("PL"))
        .when(kg.isin(S.BALANCE_SHEET_GROUPS), F.lit("BS"))
    )
    keys = ["company", "fiscal_year", "cd_acctit"]
    # Null-safe equality: a missing year or account code is a group of its own on both sides.
    on = [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys]
    return accounts.join(names, on, "left").select(
        *keys, "nm_acctit", "key_gr", statement.alias("statement"),
        "debit", "credit", (F.col("debit") - F.col("credit")).alias("net_debit"), "closing_net", "lines", "slips",
    )


def trader_evidence_months(journal: DataFrame, vat_slips: DataFrame) -> DataFrame:
    """Cleaned journal amounts by class, account, trader, remark, evidence, slip kind, VAT type and cluster,
    per month with lines, and the group's total over the months."""
    lines = classified(journal).join(vat_slip_per_key(vat_slips).select(*SLIP_KEY, "ty_mth2"), SLIP_KEY, "left")
    keys = ["company", "fiscal_year", "pl_class", "cd_acctit", "nm_trade", "nm_remark", "no_exter2", "nm_yuh", "ty_mth2", "cluster"]
    agg = lines.groupBy(*keys, "month").agg(sum0("net_amount").alias("amount"))
    return agg.withColumn("total", F.sum("amount").over(Window.partitionBy(*keys)).cast("bigint")).select(
        *keys, F.col("month").cast("int"), "amount", "total"
    )


# --- check SQL (DuckDB, same tables) -------------------------------------------------------------------

_INV = "substr(cd_acctit, 1, 3) in ('146','147','148','149','150','151','152','153','154','155','156','157','158','159','162','163','164','165','166','167','168','169','170','171','172')"
_COSTP = "substr(cd_acctit, 1, 3) in ('451','452','453','454','455')"
_CLEAN = f"""cleaned as (select * from journal_lines
  where not (coalesce(no_exter2 in (7, 27), false) or (coalesce(no_exter2 = 5, false) and {_INV} and mn_bungae2 > 0)))"""

CLASSIFY_JOURNAL_SQL = f"""
with {_CLEAN},
c as (select *,
  case when {_INV} then '매출원가' when key_gr = 14 then '매출' when key_gr between 15 and 18 then '매출원가'
       when key_gr = 19 then '판관비' when key_gr = 20 then '영업외수익' when key_gr = 21 then '영업외비용' end as pl_class,
  case when {_INV} then 2 when key_gr = 14 then 1 when key_gr between 15 and 18 then 2 when key_gr = 19 then 3
       when key_gr = 20 then 4 when key_gr = 21 then 5 end as sort_order,
  case when {_INV} or key_gr between 14 and 21 then 'PL' when key_gr = 1 or key_gr between 3 and 13 then 'BS' end as statement,
  case when {_INV} then (case substr(cd_acctit, 1, 3) when '146' then '45101' when '150' then '45501'
       when '152' then '45301' when '153' then '45401' end) end as cost_code,
  case when no_acct >= 50000 then '매입매출' else '일반' end as slip_type
  from cleaned)
select key_acctit, company, cast(substr(da_date, 1, 4) as int) as fiscal_year, cast(substr(da_date, 5, 2) as int) as month,
  da_date, no_acct, cd_acctit, cost_code, statement, pl_class, sort_order,
  case when pl_class in ('매출', '영업외수익') then mn_bungae2 - mn_bungae1 else mn_bungae1 - mn_bungae2 end as net_amount,
  slip_type, coalesce(cast(no_exter2 as varchar), 'nan') || '_' || slip_type as cluster
from c
"""

STATEMENT_MONTHLY_PL_SQL = f"""
with {_CLEAN}
select *, sales - cost as gross_profit, sales - cost - expense as operating_profit,
       sales - cost - expense + non_op_income - non_op_expense as net_profit
from (select company, cast(substr(da_date, 1, 4) as int) as fiscal_year, cast(substr(da_date, 5, 2) as int) as month,
  coalesce(sum(mn_bungae2 - mn_bungae1) filter (where cd_acctit like '4%' and not {_COSTP}), 0) as sales,
  coalesce(sum(mn_bungae1) filter (where {_INV}), 0) as cost,
  coalesce(sum(mn_bungae1 - mn_bungae2) filter (where cd_acctit like '8%'), 0) as expense,
  coalesce(sum(mn_bungae2 - mn_bungae1) filter (where key_gr = 20), 0) as non_op_income,
  coalesce(sum(mn_bungae1 - mn_bungae2) filter (where key_gr = 21), 0) as non_op_expense
  from cleaned group by all)
"""

INCOME_VERIFICATION_SQL = f"""
with {_CLEAN},
j as (select company, cast(substr(da_date, 1, 4) as int) as fiscal_year,
  coalesce(sum(mn_bungae2 - mn_bungae1) filter (where cd_acctit like '4%' and not {_COSTP}), 0) as "매출",
  coalesce(sum(mn_bungae1 - mn_bungae2) filter (where {_COSTP}), 0) as "매출원가",
  coalesce(sum(mn_bungae1 - mn_bungae2) filter (where cd_acctit like '8%'), 0) as "판관비",
  coalesce(sum(mn_bungae2 - mn_bungae1) filter (where key_gr = 20), 0) as "영업외수익",
  coalesce(sum(mn_bungae1 - mn_bungae2) filter (where key_gr = 21), 0) as "영업외비용"
  from cleaned group by all),
jl as (unpivot j on "매출", "매출원가", "판관비", "영업외수익", "영업외비용" into name item value journal),
st as (select company, fiscal_year,
         case ord_lcate when '010' then '매출' when '020' then '매출원가' when '030' then '판관비'
                        when '040' then '영업외수익' when '050' then '영업외비용' end as item, sum(mn_total2) as statement
       from income_items where ord_lcate in ('010', '020', '030', '040', '050') group by all),
pairs as (select company, fiscal_year from j union select company, fiscal_year from st),
grid as (select * from pairs cross join (values ('매출'), ('매출원가'), ('판관비'), ('영업외수익'), ('영업외비용')) t(item))
select g.company, g.fiscal_year, g.item, coalesce(st.statement, 0) as statement, coalesce(jl.journal, 0) as journal,
  coalesce(st.statement, 0) - coalesce(jl.journal, 0) as diff,
  case when abs(coalesce(st.statement, 0) - coalesce(jl.journal, 0)) <= 100 then 'ok'
       when g.item = '매출원가' then 'inventory' else 'mismatch' end as status
from grid g
left join jl on jl.company = g.company and jl.fiscal_year = g.fiscal_year and jl.item = g.item
left join st on st.company = g.company and st.fiscal_year = g.fiscal_year and st.item = g.item
"""

INVENTORY_CHECK_SQL = f"""
with j as (select company, cast(substr(da_date, 1, 4) as int) as fiscal_year,
             coalesce(sum(mn_bungae1) filter (where {_INV}), 0) as purchases,
             coalesce(sum(mn_bungae2) filter (where {_INV}), 0) as transfers
           from journal_lines group by all),
st as (select company, fiscal_year, sum(mn_total2) as sc from income_items where ord_lcate = '020' group by all)
select j.company, j.fiscal_year, purchases, transfers, purchases - transfers as inventory_increase,
  transfers as implied_cost, coalesce(sc, 0) as statement_cost, coalesce(sc, 0) - transfers as diff,
  abs(coalesce(sc, 0) - transfers) <= 100 as ok
from j left join st using (company, fiscal_year)
"""

SLIP_COUNT_SQL = """
select company, cast(substr(da_date, 1, 4) as int) as fiscal_year, no_exter2,
  case when no_acct >= 50000 then '매입매출' else '일반' end as slip_type,
  count(distinct (da_date, no_acct)) as slips, count(*) as lines
from journal_lines group by all
"""

COMPANY_TYPE_SQL = """
with s as (select company, cast(substr(da_date, 1, 4) as int) as fiscal_year, da_date, no_acct,
             bool_or(coalesce(no_exter2 = 90, false)) as h90, bool_or(coalesce(no_exter2 = 88, false)) as h88,
             bool_or(coalesce(no_exter2 = 86, false)) as h86
           from journal_lines group by all),
p as (select company, fiscal_year, count(*) as slips,
        count(*) filter (where h90) / count(*) * 100 as share_90,
        count(*) filter (where h88) / count(*) * 100 as share_88,
        count(*) filter (where h86) / count(*) * 100 as share_86
      from s group by all)
select *, case when share_90 >= 50 then '은행자동이체형' when share_88 >= 35 then '신용카드형'
               when share_86 >= 30 then '세금계산서형' end as company_type
from p
"""

COMPANY_PROFILE_SQL = f"""
with t as ({COMPANY_TYPE_SQL})
select c.company, t.fiscal_year, nm_ceo, nm_upte, nm_item, no_saup, yn_private,
  case yn_private when 1 then '개인' when 0 then '법인' end as company_kind, nm_bank, nm_taxoffcom, t.company_type
from companies c left join t using (company)
"""

CARD_UNREFLECTED_SQL = """
select sq_sbook, company, cast(substr(da_sbook, 1, 4) as int) as fiscal_year, substr(da_sbook, 5, 2) as month,
  '카드미반영' as source, '카드미반영' as pl_class, 99 as sort_order, 88.5 as evidence_type,
  nm_acctit_cha as account, cd_acctit_cha as account_code, nm_trade as trader, da_sbook as acct_date,
  mn_total as net_amount,
  case ty_jungstat when 1 then '확정가능' when 2 then '전표확정' when 3 then '확정제외' when 4 then '중복전표'
                   when 5 then '미추천' when 6 then '삭제' end as card_status,
  case ty_gongjea when 1 then '불공제' when 2 then '공제' end as deduction,
  bizcond as biz_cond, bizcate as biz_cate
from card_slips where ty_jungstat in (1, 3, 4, 5)
"""

ATTACH_VAT_SLIPS_SQL = """
with v as (select *, row_number() over (partition by company, da_date, no_acct order by sq_vat) as rn,
             count(*) over (partition by company, da_date, no_acct) as sp_count from vat_slips)
select j.key_acctit, j.company, j.da_date, j.no_acct, coalesce(v.sp_count, 0) as sp_count, v.ty_mth, v.ty_mth2,
  v.no_bisocial, v.mn_mnam, v.mn_vat, v.mn_sum, v.dt_send, v.no_ntsappr, v.cd_notdedct,
  case when (v.dt_send is null or trim(v.dt_send) = '') and (v.no_ntsappr is null or trim(v.no_ntsappr) = '')
       then 'N' else 'Y' end as e_invoice
from journal_lines j left join (select * from v where rn = 1) v using (company, da_date, no_acct)
"""

JOURNAL_BALANCE_CHECK_SQL = """
with g as (select company, da_date, no_acct, sq_line, cd_acctit, nm_acctit, key_gr, nm_gubun_bungae, ty_gubn,
             mn_bungae1, mn_bungae2, no_exter2, nm_trade, cd_trade, nm_remark, nm_yuh, dt_insert, count(*) as c
           from journal_lines group by all),
s as (select company, da_date, no_acct, sum(mn_bungae1 * c) as debit, sum(mn_bungae2 * c) as credit, sum(c) as lines,
        sum(c - 1) as repeated_lines from g group by all)
select * from s where debit <> credit or repeated_lines > 0
"""

TRADER_EVIDENCE_MONTHS_SQL = f"""
with c as ({CLASSIFY_JOURNAL_SQL}),
v as (select company, da_date, no_acct, ty_mth2 from (
        select *, row_number() over (partition by company, da_date, no_acct order by sq_vat) as rn from vat_slips) where rn = 1),
l as (select c.company, c.fiscal_year, c.pl_class, j.cd_acctit, j.nm_trade, j.nm_remark, j.no_exter2, j.nm_yuh,
        v.ty_mth2, c.cluster, c.month, c.net_amount
      from c join journal_lines j using (key_acctit)
      left join v on v.company = j.company and v.da_date = j.da_date and v.no_acct = j.no_acct),
a as (select company, fiscal_year, pl_class, cd_acctit, nm_trade, nm_remark, no_exter2, nm_yuh, ty_mth2, cluster, month,
        coalesce(sum(net_amount), 0) as amount from l group by all)
select *, sum(amount) over (partition by company, fiscal_year, pl_class, cd_acctit, nm_trade, nm_remark, no_exter2, nm_yuh,
                            ty_mth2, cluster) as total
from a
"""

# Trial balance of movements per company, year and account, in DuckDB SQL.
ACCOUNT_MOVEMENTS_SQL = """
with t as (
  select company, cast(substr(da_date, 1, 4) as int) as fiscal_year, cd_acctit,
    max(nm_acctit) as nm_acctit, max(key_gr) as key_gr,
    sum(coalesce(mn_bungae1, 0)) as debit, sum(coalesce(mn_bungae2, 0)) as credit,
    sum(case when no_exter2 in (7, 27) then coalesce(mn_bungae1, 0) - coalesce(mn_bungae2, 0) else 0 end) as closing_net,
    count(*) as lines, count(distinct (da_date, no_acct)) as slips
  from journal_lines group by all)
select company, fiscal_year, cd_acctit, nm_acctit, key_gr,
  case when key_gr between 14 and 21 then 'PL' when key_gr = 1 or key_gr between 3 and 13 then 'BS' end as statement,
  debit, credit, debit - credit as net_debit, closing_net, lines, slips
from t
"""
