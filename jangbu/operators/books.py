"""A year's books from the journal and the opening balances: trial balance, cash flow, and balances carried into the next year.

Journal lines whose date isn't a valid yyyyMMdd date belong to no year; ``undated`` gives them. Lines posted twice and closing
transfers count, since these statements show the books as they stand. Missing amounts count as 0. All sums are combined before
their shuffle, so a dominant company or account is no burden to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jangbu.functions.derive import acct_dt, sum0
from jangbu.functions.joins import join_small
from jangbu.operators.journal import CREDIT, DEBIT, SLIP_KEY, is_inventory, prefix3
from jangbu.operators.open_items import PAYABLES, RECEIVABLES

CASH = ["101", "103"]
# Balance-sheet accounts have groups up to this one.
LAST_BALANCE_GROUP = 13
# Profits and losses end up here when a year is closed.
RETAINED_EARNINGS = "37500"


def undated(journal: DataFrame) -> DataFrame:
    """Journal lines without a valid date."""
    return journal.where(acct_dt("da_date").isNull())


def _net(debit: str, credit: str) -> Column:
    return F.coalesce(debit, F.lit(0)) - F.coalesce(credit, F.lit(0))


def with_account_names(rows: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Adds account and group_name of ``cd_acctit``; null for codes that the chart of accounts lacks."""
    names = account_codes.groupBy(F.col("cd_acctit").alias("_code")).agg(F.min(F.struct("nm_acctit", "gr_name")).alias("_name"))
    joined = join_small(rows, names, F.col("cd_acctit") == F.col("_code"), "left")
    return joined.withColumns({"account": F.col("_name.nm_acctit"), "group_name": F.col("_name.gr_name")}).drop("_code", "_name")


def trial_balance(journal: DataFrame, opening_balances: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Opening balance, debits, credits and closing balance of each balance-sheet account per company and year, for accounts with
    postings or an opening balance. Balances are debit - credit. Inventory accounts are marked as PL, since purchases are costed
    at once in the income statement."""
    day, zero = acct_dt("da_date"), F.lit(0).cast("bigint")
    postings = journal.where(day.isNotNull() & F.col("key_gr").between(1, LAST_BALANCE_GROUP)).select(
        "company", F.year(day).alias("fiscal_year"), "cd_acctit", zero.alias("opening"), F.col(DEBIT).alias("debit"), F.col(CREDIT).alias("credit")
    )
    opening = opening_balances.select(
        "company", "fiscal_year", "cd_acctit", _net("mn_debit", "mn_credit").alias("opening"), zero.alias("debit"), zero.alias("credit")
    )
    sums = postings.unionByName(opening).groupBy("company", "fiscal_year", "cd_acctit").agg(*[sum0(c).alias(c) for c in ("opening", "debit", "credit")])
    return with_account_names(sums, account_codes).select(
        "company", "fiscal_year", "cd_acctit", "account", "group_name", F.when(is_inventory(), "PL").otherwise("BS").alias("statement"),
        "opening", "debit", "credit", (F.col("opening") + F.col("debit") - F.col("credit")).alias("closing"),
    )


def cash_flow(journal: DataFrame, account_codes: DataFrame) -> DataFrame:
    """Where each month's cash came from (amount above 0) and what it was spent on (below 0), by the other accounts of all slips that
    touch a cash account. What unbalanced slips leave unexplained is a row without an account, so a month's amounts always
    sum to its change in cash."""
    day = acct_dt("da_date")
    # One row for each slip and account, so that a slip of any length is small when its rows meet.
    sums = journal.where(day.isNotNull()).groupBy(*SLIP_KEY, "cd_acctit").agg(F.sum(_net(DEBIT, CREDIT)).alias("net"))
    is_cash = F.coalesce(prefix3().isin(CASH), F.lit(False))
    touched = sums.withColumn("cash", is_cash).withColumn("_any", F.max("cash").over(Window.partitionBy(*SLIP_KEY))).where("_any and cd_acctit is not null")
    months = touched.groupBy("company", F.year(day).alias("fiscal_year"), F.month(day).alias("month"), "cd_acctit", "cash").agg(F.sum("net").alias("net"))

    # Each sum counts once for its account and once for the rest, which is 0 where debits equal credits.
    own = F.struct(F.col("cd_acctit"), (-F.col("net")).alias("amount"), F.lit(False).alias("rest"))
    rest = F.struct(F.lit(None).cast("string").alias("cd_acctit"), F.col("net").alias("amount"), F.lit(True).alias("rest"))
    parts = months.select("company", "fiscal_year", "month", F.inline(F.when(F.col("cash"), F.array(rest)).otherwise(F.array(own, rest))))
    flows = parts.groupBy("company", "fiscal_year", "month", "cd_acctit", "rest").agg(F.sum("amount").cast("bigint").alias("amount"))
    return with_account_names(flows.where("not rest or amount <> 0"), account_codes).select(
        "company", "fiscal_year", "month", "cd_acctit", "account", "group_name", "amount"
    )


def year_end_carry_forward(journal: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Balances (debit - credit) that each year hands to the next one, beside the opening balances recorded there.

    A year's balance starts from the company's latest opening balances up to that year, or from nothing, and adds all postings since.
    Profits and losses go to retained earnings; receivables and payables are kept per counterparty. ``recorded`` is null for
    years without any opening balances. Accounts that are 0 on both sides are left out."""
    day = acct_dt("da_date")
    account = F.when(F.col("key_gr") > LAST_BALANCE_GROUP, RETAINED_EARNINGS).otherwise(F.col("cd_acctit"))
    zero = F.lit(0).cast("bigint")
    postings = journal.where(day.isNotNull()).select(
        "company", F.year(day).alias("year"), account.alias("cd_acctit"), "cd_trade", _net(DEBIT, CREDIT).alias("net"), zero.alias("opening"), F.lit(False).alias("opens")
    )
    balance = _net("mn_debit", "mn_credit")
    opening = opening_balances.select(
        "company", F.col("fiscal_year").alias("year"), "cd_acctit", "cd_trade", balance.alias("net"), balance.alias("opening"), F.lit(True).alias("opens")
    )
    trade = F.when(prefix3().isin(RECEIVABLES + PAYABLES), F.coalesce("cd_trade", F.lit(""))).otherwise("")
    sums = postings.unionByName(opening).groupBy("company", "year", "cd_acctit", trade.alias("cd_trade")).agg(
        F.sum("net").alias("net"), F.sum("opening").alias("opening"), F.max("opens").alias("opens")
    )

    # A company has few years, so its years fit in one row.
    years = sums.groupBy(F.col("company").alias("_company")).agg(
        F.collect_set("year").alias("years"), F.collect_set(F.when(F.col("opens"), F.col("year"))).alias("opened")
    )
    known = join_small(sums, years, F.col("company").eqNullSafe(F.col("_company")))
    # A year's sums reach all later years up to the next one that starts from opening balances of its own.
    reached = F.filter("years", lambda y: (y >= F.col("year")) & ~F.exists("opened", lambda o: (o > F.col("year")) & (o <= y)))
    carried = F.transform(reached, lambda y: F.struct((y + 1).alias("fiscal_year"), F.col("net").alias("carried"), zero.alias("recorded")))
    own = F.array(F.struct(F.col("year").alias("fiscal_year"), zero.alias("carried"), F.col("opening").alias("recorded")))
    follows = F.col("opens") & F.array_contains("years", F.col("year") - 1)
    parts = known.select("company", "cd_acctit", "cd_trade", "opened", F.inline(F.when(follows, F.concat(carried, own)).otherwise(carried)))
    out = parts.groupBy("company", "fiscal_year", "cd_acctit", "cd_trade").agg(
        F.sum("carried").cast("bigint").alias("carried"),
        F.sum(F.when(F.array_contains("opened", F.col("fiscal_year")), F.col("recorded"))).cast("bigint").alias("recorded"),
    )
    return out.where("carried <> 0 or recorded <> 0").withColumn("diff", F.col("recorded") - F.col("carried"))


def missing_openings(carried: DataFrame) -> DataFrame:
    """Carried balances of years that have no opening balances, in the form of that table."""
    balance = F.col("carried")
    return carried.where("recorded is null").select(
        "company", "fiscal_year", "cd_acctit", F.when(F.col("cd_trade") != "", F.col("cd_trade")).alias("cd_trade"),
        F.greatest(balance, F.lit(0)).alias("mn_debit"), F.greatest(-balance, F.lit(0)).alias("mn_credit"),
    )


_DATED = """j as (
  select *, cast(case when regexp_full_match(da_date, '[0-9]{8}') then try_strptime(da_date, '%Y%m%d') end as date) as d,
         coalesce(mn_bungae1, 0) - coalesce(mn_bungae2, 0) as net
  from journal_lines)"""

TRIAL_BALANCE_SQL = f"""
with {_DATED},
r as (
  select company, year(d) as fiscal_year, cd_acctit, 0 as opening, coalesce(mn_bungae1, 0) as debit, coalesce(mn_bungae2, 0) as credit
  from j where d is not null and key_gr between 1 and 13
  union all
  select company, fiscal_year, cd_acctit, coalesce(mn_debit, 0) - coalesce(mn_credit, 0), 0, 0 from opening_balances),
s as (select company, fiscal_year, cd_acctit, sum(opening) as opening, sum(debit) as debit, sum(credit) as credit from r group by all)
select s.*, a.nm_acctit as account, a.gr_name as group_name, opening + debit - credit as closing,
       if(left(cd_acctit, 3) between '146' and '159' or left(cd_acctit, 3) between '162' and '172', 'PL', 'BS') as statement
from s left join (select distinct cd_acctit, nm_acctit, gr_name from account_codes) a using (cd_acctit)
"""

CASH_FLOW_SQL = f"""
with {_DATED},
c as (select *, left(cd_acctit, 3) in ('101', '103') as cash from j where d is not null),
t as (
  select * from c where exists (
    select 1 from c k where k.cash and k.company is not distinct from c.company and k.da_date = c.da_date and k.no_acct is not distinct from c.no_acct)),
f as (select company, year(d) as fiscal_year, month(d) as month, cd_acctit, -sum(net) as amount from t where not cash group by all),
m as (select company, year(d) as fiscal_year, month(d) as month, sum(net) as change from t where cash group by all),
e as (select company, fiscal_year, month, sum(amount) as explained from f group by all),
w as (
  select * from f
  union all
  select company, fiscal_year, month, null, change - coalesce(explained, 0) from m left join e using (company, fiscal_year, month)
  where change <> coalesce(explained, 0))
select w.*, a.nm_acctit as account, a.gr_name as group_name
from w left join (select distinct cd_acctit, nm_acctit, gr_name from account_codes) a using (cd_acctit)
"""

YEAR_END_CARRY_FORWARD_SQL = f"""
with {_DATED},
o as (
  select company, fiscal_year as y, cd_acctit, if(left(cd_acctit, 3) in ('108', '251', '253'), coalesce(cd_trade, ''), '') as cd_trade,
         sum(coalesce(mn_debit, 0) - coalesce(mn_credit, 0)) as amount
  from opening_balances group by all),
p as (
  select company, year(d) as y, if(key_gr >= 14, '37500', cd_acctit) as a, if(left(a, 3) in ('108', '251', '253'), coalesce(cd_trade, ''), '') as t,
         sum(net) as amount
  from j where d is not null group by all),
years as (select company, y from o union select company, y from p),
base as (select company, y, (select max(o.y) from o where o.company = years.company and o.y <= years.y) as since from years),
c as (
  select b.company, b.y + 1 as fiscal_year, o.cd_acctit, o.cd_trade, o.amount as carried, 0 as recorded from base b join o on o.company = b.company and o.y = b.since
  union all
  select b.company, b.y + 1, p.a, p.t, p.amount, 0 from base b join p on p.company = b.company and p.y <= b.y and p.y >= coalesce(b.since, 0)
  union all
  select o.company, o.y, o.cd_acctit, o.cd_trade, 0, o.amount from o join years on years.company = o.company and years.y = o.y - 1),
s as (select company, fiscal_year, cd_acctit, cd_trade, sum(carried) as carried, sum(recorded) as known from c group by all),
opened as (select distinct company, y as fiscal_year, true as has_any from o)
select s.*, case when has_any then known end as recorded, case when has_any then known end - carried as diff
from s left join opened using (company, fiscal_year) where carried <> 0 or known <> 0
"""
