"""Unpaid receivables and payables per counterparty at each year's end, split by age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jangbu.functions.derive import acct_dt

# First three digits of the accounts, and the side on which their items are booked.
RECEIVABLES, PAYABLES = ["108"], ["251", "253"]
# Greatest age in days of each part; what is older, and what was open before the year, is the last part.
PARTS = [("days_30", 30), ("days_90", 90), ("days_180", 180)]
KEYS = ["company", "fiscal_year", "cd_acctit", "cd_trade"]


def _is_open_item_account() -> Column:
    return F.substring("cd_acctit", 1, 3).isin(RECEIVABLES + PAYABLES)


def undated_lines(journal: DataFrame) -> DataFrame:
    """Journal lines of these accounts that belong to no year, since their date isn't a valid yyyyMMdd date."""
    return journal.where(_is_open_item_account() & acct_dt("da_date").isNull())


def open_items_aging(journal: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Per company, fiscal year, account and counterparty: the balance (items less settlements) and its parts by age.

    All settlements of the year together pay the oldest items first. What a part leaves unpaid therefore follows from the sums of
    the parts: everything from this part on back in time, less the settlements, but no more than the part itself. So a
    counterparty with any number of lines is one row of sums, combined before the shuffle."""
    receivable = F.substring("cd_acctit", 1, 3).isin(RECEIVABLES)

    def sides(rows: DataFrame, year: Column, age: Column, debit: str, credit: str) -> DataFrame:
        return rows.where(_is_open_item_account()).select(
            "company", year.cast("int").alias("fiscal_year"), "cd_acctit", F.coalesce("cd_trade", F.lit("")).alias("cd_trade"), age.alias("age"),
            F.when(receivable, F.col(debit)).otherwise(F.col(credit)).alias("item"),
            F.when(receivable, F.col(credit)).otherwise(F.col(debit)).alias("settled"),
        )

    day = acct_dt("da_date")
    lines = sides(journal.where(day.isNotNull()), F.year(day), F.datediff(F.make_date(F.year(day), F.lit(12), F.lit(31)), day), "mn_bungae1", "mn_bungae2")
    opening = sides(opening_balances, F.col("fiscal_year"), F.lit(None).cast("int"), "mn_debit", "mn_credit")

    part = F.lit("older")
    for name, days in reversed(PARTS):
        part = F.when(F.col("age") <= days, name).otherwise(part)
    names = [name for name, _ in PARTS] + ["older"]
    in_part = [F.coalesce(F.sum(F.when(part == name, F.col("item"))), F.lit(0)).alias(name) for name in names]
    sums = lines.unionByName(opening).groupBy(*KEYS).agg(F.coalesce(F.sum("settled"), F.lit(0)).alias("settled"), *in_part)

    unpaid, balance = [], -F.col("settled")
    for name in reversed(names):
        balance = balance + F.col(name)
        unpaid.append(F.greatest(F.lit(0), F.least(F.col(name), balance)).cast("bigint").alias(name))
    return sums.select(*KEYS, balance.cast("bigint").alias("balance"), *reversed(unpaid))


OPEN_ITEMS_AGING_SQL = """
with i as (
  select company, year(d) as fiscal_year, cd_acctit, coalesce(cd_trade, '') as cd_trade, make_date(year(d), 12, 31) - d as age, key_acctit as k,
         if(cd_acctit like '108%', mn_bungae1, mn_bungae2) as item, if(cd_acctit like '108%', mn_bungae2, mn_bungae1) as settled
  from (select *, cast(try_strptime(da_date, '%Y%m%d') as date) as d from journal_lines
        where left(cd_acctit, 3) in ('108', '251', '253') and regexp_full_match(da_date, '[0-9]{8}'))
  where d is not null
  union all
  select company, fiscal_year, cd_acctit, coalesce(cd_trade, ''), 9999, key_open,
         if(cd_acctit like '108%', mn_debit, mn_credit), if(cd_acctit like '108%', mn_credit, mn_debit)
  from opening_balances where left(cd_acctit, 3) in ('108', '251', '253')),
w as (
  select *, sum(settled) over g as paid, sum(item) over (g order by age desc, k rows unbounded preceding) as until from i
  window g as (partition by company, fiscal_year, cd_acctit, cd_trade)),
o as (select *, greatest(0, least(item, until - paid)) as unpaid from w)
select company, fiscal_year, cd_acctit, cd_trade, sum(item) - sum(settled) as balance,
       coalesce(sum(unpaid) filter (where age <= 30), 0) as days_30, coalesce(sum(unpaid) filter (where age between 31 and 90), 0) as days_90,
       coalesce(sum(unpaid) filter (where age between 91 and 180), 0) as days_180, coalesce(sum(unpaid) filter (where age > 180), 0) as older
from o group by all
"""
