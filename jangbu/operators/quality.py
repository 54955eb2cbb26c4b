"""Data-quality checks of the current ledger: conditional required columns, counted and quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import count_if, is_blank, sum0
from jangbu.sources.ledger import CURRENT_LEDGER_SQL

SCOPE = ["company", "fiscal_year"]


def required_column_rules() -> list[tuple[str, Column, Column]]:
    """(rule, applies, fails) for each conditional required-column rule. Missing = null or blank."""
    ev = F.col("evidence_type")
    einv = F.coalesce(ev.isin([S.EV_TAX_INVOICE, S.EV_ZERO_RATE]), F.lit(False))
    card = F.coalesce(ev.isin([S.EV_CARD, S.EV_CARD_MISSING]), F.lit(False))
    missing = F.coalesce(ev == F.lit(S.EV_CARD_MISSING), F.lit(False))
    nd = F.coalesce(F.col("deduction") == F.lit(S.DEDUCTION_NONDEDUCTIBLE), F.lit(False))
    return [
        ("einvoice", einv, is_blank("send_date") | is_blank("nts_approval")),
        ("card", card, is_blank("card_status") | is_blank("deduction")),
        ("card_missing", missing, is_blank("biz_cond") | is_blank("biz_cate")),
        ("nondeduct", nd, is_blank("nondeduct_code")),
        ("date", F.lit(True), F.col("acct_dt").isNull()),
        ("amount", F.lit(True), F.col("net_amount").isNull()),
    ]


def required_column_check(led: DataFrame) -> DataFrame:
    """Per company-year and rule (all six, zero counts included): rows checked, rows failing, and the
    amount of failing rows."""
    measures = []
    rows = []
    for i, (rule, applies, fails) in enumerate(required_column_rules()):
        bad = applies & fails
        measures += [count_if(applies).alias(f"c{i}"), count_if(bad).alias(f"f{i}"), sum0(F.when(bad, F.col("net_amount"))).alias(f"a{i}")]
        rows.append(F.struct(F.lit(rule).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"f{i}").alias("failed"), F.col(f"a{i}").alias("amount")))
    agg = led.groupBy(*SCOPE).agg(*measures)
    return agg.select(*SCOPE, F.inline(F.array(*rows)))


def failing_rows(led: DataFrame) -> DataFrame:
    """Ledger rows breaking at least one rule, with the names of the rules they break (for quarantine)."""
    names = F.array(*[F.when(applies & fails, F.lit(rule)) for rule, applies, fails in required_column_rules()])
    return led.withColumn("failed_rules", F.array_compact(names)).where(F.size("failed_rules") > 0)


REQUIRED_COLUMN_CHECK_SQL = CURRENT_LEDGER_SQL + """,
r as (select *,
  coalesce(evidence_type in (86, 87), false) as a_e,
  coalesce(evidence_type in (88, 88.5), false) as a_c,
  coalesce(evidence_type = 88.5, false) as a_m,
  coalesce(deduction = '불공제', false) as a_n,
  (send_date is null or trim(send_date) = '' or nts_approval is null or trim(nts_approval) = '') as f_e,
  (card_status is null or trim(card_status) = '' or deduction is null or trim(deduction) = '') as f_c,
  (biz_cond is null or trim(biz_cond) = '' or biz_cate is null or trim(biz_cate) = '') as f_m,
  (nondeduct_code is null or trim(nondeduct_code) = '') as f_n
  from cur),
agg as (select company, fiscal_year,
  count(*) filter (where a_e) as c_e, count(*) filter (where a_e and f_e) as x_e, coalesce(sum(net_amount) filter (where a_e and f_e), 0) as s_e,
  count(*) filter (where a_c) as c_c, count(*) filter (where a_c and f_c) as x_c, coalesce(sum(net_amount) filter (where a_c and f_c), 0) as s_c,
  count(*) filter (where a_m) as c_m, count(*) filter (where a_m and f_m) as x_m, coalesce(sum(net_amount) filter (where a_m and f_m), 0) as s_m,
  count(*) filter (where a_n) as c_n, count(*) filter (where a_n and f_n) as x_n, coalesce(sum(net_amount) filter (where a_n and f_n), 0) as s_n,
  count(*) as c_d, count(*) filter (where acct_dt is null) as x_d, coalesce(sum(net_amount) filter (where acct_dt is null), 0) as s_d,
  count(*) as c_a, count(*) filter (where net_amount is null) as x_a, 0 as s_a
  from r group by all)
select company, fiscal_year, 'einvoice' as rule, c_e as checked, x_e as failed, s_e as amount from agg
union all select company, fiscal_year, 'card', c_c, x_c, s_c from agg
union all select company, fiscal_year, 'card_missing', c_m, x_m, s_m from agg
union all select company, fiscal_year, 'nondeduct', c_n, x_n, s_n from agg
union all select company, fiscal_year, 'date', c_d, x_d, s_d from agg
union all select company, fiscal_year, 'amount', c_a, x_a, s_a from agg
"""
