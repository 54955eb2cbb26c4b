"""Expense accounts of a company, as shares of revenue, against the companies of the same business type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import pct, sum0
from jangbu.sources.ledger import CURRENT_LEDGER_SQL, SCOPE


def peer_comparison(led: DataFrame, companies: DataFrame) -> DataFrame:
    """Per company-year with revenue and each expense account that any of its peers has: amount, share of revenue in percent, and
    the peers' number, median share and the company's rank (1 = highest share). Peers have the same year and business type; one
    without the account counts with 0.

    The ledger is summed per company-year and account first. The rows compared are those of the result, so no two companies are
    paired; each account of a business type is ranked on its own."""
    sums = led.where(F.col("pl_class").isin(S.CLASS_REVENUE, S.CLASS_EXPENSE)).groupBy(*SCOPE, "pl_class", "account").agg(sum0("net_amount").alias("amount"))
    revenue = sums.where(F.col("pl_class") == S.CLASS_REVENUE).groupBy(*SCOPE).agg(F.sum("amount").alias("revenue")).where("revenue > 0")
    peers = revenue.join(companies.select("company", "nm_upte").where("nm_upte is not null"), "company")
    spent = sums.where(F.col("pl_class") == S.CLASS_EXPENSE).select(*SCOPE, "account", "amount")

    kind = ["fiscal_year", "nm_upte"]
    accounts = spent.join(peers, SCOPE).select(*kind, "account").distinct()
    rows = peers.join(accounts, kind).join(spent, [*SCOPE, "account"], "left").withColumn("amount", F.coalesce("amount", F.lit(0)).cast("bigint"))
    rows = rows.withColumn("share", pct(F.col("amount"), F.col("revenue")))

    account = Window.partitionBy(*kind, "account")
    rows = rows.withColumn("peers", F.count(F.lit(1)).over(account)).withColumn("_place", F.row_number().over(account.orderBy("share", "company")))
    middle = F.col("_place").isin(F.floor((F.col("peers") + 1) / 2), F.floor(F.col("peers") / 2) + 1)
    return rows.select(
        *SCOPE, "account", "nm_upte", "amount", "share", "peers", F.avg(F.when(middle, F.col("share"))).over(account).alias("peer_median"),
        F.rank().over(account.orderBy(F.desc("share"))).cast("bigint").alias("rank"),
    )


PEER_COMPARISON_SQL = CURRENT_LEDGER_SQL + """, p as (
  select company, fiscal_year, nm_upte, sum(net_amount) as revenue from cur join companies using (company)
  where pl_class = '매출' group by all having sum(net_amount) > 0),
s as (select company, fiscal_year, account, coalesce(sum(net_amount), 0) as amount from cur where pl_class = '판관비' group by all),
a as (select distinct fiscal_year, nm_upte, account from s join p using (company, fiscal_year)),
d as (select p.*, a.account, coalesce(s.amount, 0) as amount, coalesce(s.amount, 0) / p.revenue * 100 as share
      from p join a using (fiscal_year, nm_upte)
      left join s on s.company = p.company and s.fiscal_year = p.fiscal_year and s.account = a.account)
select company, fiscal_year, account, nm_upte, amount, share, count(*) over g as peers, median(share) over g as peer_median,
       rank() over (partition by fiscal_year, nm_upte, account order by share desc) as rank
from d window g as (partition by fiscal_year, nm_upte, account)
"""
