"""Chart datasets: the rows behind the finance charts (drawing is left to the consumer).

Chart data treat odd values like the charts do: month as a number, unknown or null evidence as '기타',
only a null trader as '(미지정)' ('' stays), null amounts in the last size bucket. Rankings are windows over
per-account or per-trader aggregates; "top n" filters use ``row_number() <= n``, which Spark plans with a
partial per-group limit before the shuffle. Fixed domains (months 1-12, weekdays, buckets) are made with
conditional aggregates and ``inline`` of a literal array per company-year, not with joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import amount_bucket_chart, count_if, count_lines, evidence_chart, pct, sum0, sum_if, trader_chart
from jangbu.functions.joins import join_small
from jangbu.functions.quantiles import exact_quantiles
from jangbu.sources.ledger import CURRENT_LEDGER_SQL

SCOPE = ["company", "fiscal_year"]
MONTH_RANGE = list(range(1, 13))


def month_int() -> Column:
    return F.col("month").try_cast("int")


def _class_is(name: str) -> Column:
    return F.col("pl_class") == F.lit(name)


def _top(agg: DataFrame, keys: list[str], amount: str, tie: str, n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(amount).desc(), F.col(tie).asc())
    return agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def pl_overview(led: DataFrame) -> DataFrame:
    """Total amount per P&L class."""
    return led.groupBy(*SCOPE, "pl_class").agg(sum0("net_amount").alias("amount"))


def _rce() -> list[Column]:
    return [
        sum_if(_class_is(S.CLASS_REVENUE)).alias("revenue"),
        sum_if(_class_is(S.CLASS_COST)).alias("cost"),
        sum_if(_class_is(S.CLASS_EXPENSE)).alias("expense"),
    ]


def revenue_vs_cost(led: DataFrame) -> DataFrame:
    """Revenue, cost of sales, expenses, gross and operating profit per company-year."""
    agg = led.groupBy(*SCOPE).agg(*_rce())
    return agg.select(
        *SCOPE, "revenue", "cost", "expense",
        (F.col("revenue") - F.col("cost")).alias("gross_profit"),
        (F.col("revenue") - F.col("cost") - F.col("expense")).alias("operating_profit"),
    )


def expense_breakdown(led: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` expense accounts plus the rest as '기타' (only when more than ``n``), share and total."""
    agg = led.where(_class_is(S.CLASS_EXPENSE)).groupBy(*SCOPE, "account").agg(sum0("net_amount").alias("amount"))
    w = Window.partitionBy(*SCOPE).orderBy(F.col("amount").desc(), F.col("account").asc())
    named = agg.withColumn("_rank", F.row_number().over(w)).withColumn(
        "account", F.when(F.col("_rank") <= n, F.col("account")).otherwise(F.lit(S.OTHER_GROUP))
    )
    out = named.groupBy(*SCOPE, "account").agg(F.sum("amount").cast("bigint").alias("amount"))
    out = out.withColumn("total", F.sum("amount").over(Window.partitionBy(*SCOPE)).cast("bigint"))
    return out.select(*SCOPE, "account", "amount", pct(F.col("amount"), F.col("total")).alias("share"), "total")


def cost_structure(led: DataFrame) -> DataFrame:
    """Cost-of-sales amount per account."""
    return led.where(_class_is(S.CLASS_COST)).groupBy(*SCOPE, "account").agg(sum0("net_amount").alias("amount"))


def _monthly_rce(led: DataFrame) -> DataFrame:
    """Exactly twelve rows per company-year, month 1..12: revenue, cost, expense (0 when none)."""
    m = month_int()
    cols = []
    for month in MONTH_RANGE:
        in_month = m == F.lit(month)
        cols += [
            sum_if(in_month & _class_is(S.CLASS_REVENUE)).alias(f"r{month}"),
            sum_if(in_month & _class_is(S.CLASS_COST)).alias(f"c{month}"),
            sum_if(in_month & _class_is(S.CLASS_EXPENSE)).alias(f"e{month}"),
        ]
    agg = led.groupBy(*SCOPE).agg(*cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(month).alias("month"),
                F.col(f"r{month}").alias("revenue"),
                F.col(f"c{month}").alias("cost"),
                F.col(f"e{month}").alias("expense"),
            )
            for month in MONTH_RANGE
        ]
    )
    return agg.select(*SCOPE, F.inline(rows))


def _margin(num: Column, revenue: Column) -> Column:
    return (
        F.when(revenue != 0, num.cast("double") / revenue.cast("double") * F.lit(100.0))
        .when(num == 0, F.lit(0.0))
        .when(num > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def profit_margin(led: DataFrame) -> DataFrame:
    """Gross and operating margin in percent for months 1..12 (revenue 0: 0, +inf or -inf by the sign of
    the numerator)."""
    m = _monthly_rce(led)
    r, c, e = F.col("revenue"), F.col("cost"), F.col("expense")
    return m.select(
        *SCOPE, F.col("month").cast("int"),
        _margin(r - c, r).alias("gross_margin"),
        _margin(r - c - e, r).alias("operating_margin"),
    )


def monthly_pl(led: DataFrame) -> DataFrame:
    """Revenue, cost of sales and expenses for months 1..12, zero filled."""
    return _monthly_rce(led).select(*SCOPE, F.col("month").cast("int"), "revenue", "cost", "expense")


def monthly_revenue(led: DataFrame) -> DataFrame:
    """Revenue per month and revenue account."""
    return (
        led.where(_class_is(S.CLASS_REVENUE))
        .groupBy(*SCOPE, month_int().alias("month"), "account")
        .agg(sum0("net_amount").alias("amount"))
    )


def monthly_expense(led: DataFrame, n: int = 5) -> DataFrame:
    """Monthly expenses of the ``n`` largest expense accounts and '기타' for the rest: every month present
    among the expense rows gets all kept accounts and '기타', zero filled."""
    exp = led.where(_class_is(S.CLASS_EXPENSE))
    by_month = exp.groupBy(*SCOPE, "account", month_int().alias("month")).agg(sum0("net_amount").alias("amount"))
    totals = by_month.groupBy(*SCOPE, "account").agg(F.sum("amount").alias("_t"))
    top = _top(totals, SCOPE, "_t", "account", n).select(*SCOPE, "account", F.lit(True).alias("_top"))
    grouped = (
        by_month.join(top, SCOPE + ["account"], "left")
        .withColumn("account", F.when(F.col("_top"), F.col("account")).otherwise(F.lit(S.OTHER_GROUP)))
        .groupBy(*SCOPE, "month", "account")
        .agg(F.sum("amount").cast("bigint").alias("amount"))
    )
    months = by_month.select(*SCOPE, "month").distinct()
    names = (
        top.select(*SCOPE, "account")
        .unionByName(months.select(*SCOPE).distinct().withColumn("account", F.lit(S.OTHER_GROUP)))
        .distinct()
    )
    dense = months.join(names, SCOPE)
    out = dense.join(grouped, SCOPE + ["month", "account"], "left")
    return out.select(*SCOPE, F.col("month").cast("int"), "account", F.coalesce(F.col("amount"), F.lit(0)).cast("bigint").alias("amount"))


def monthly_count(led: DataFrame) -> DataFrame:
    """Lines per month and the mean of the monthly counts of the company-year."""
    agg = led.groupBy(*SCOPE, month_int().alias("month")).agg(count_lines().alias("lines"))
    return agg.withColumn("mean_lines", F.avg("lines").over(Window.partitionBy(*SCOPE)))


def monthly_avg(led: DataFrame) -> DataFrame:
    """Mean amount of a line per month (null amounts skipped)."""
    return led.groupBy(*SCOPE, month_int().alias("month")).agg(
        (F.sum("net_amount").cast("double") / F.nullif(F.sum("amounts"), F.lit(0))).alias("mean")
    )


def _top_traders(led: DataFrame, cond: Column, n: int) -> DataFrame:
    agg = led.where(cond).groupBy(*SCOPE, trader_chart().alias("trader")).agg(sum0("net_amount").alias("amount"))
    return _top(agg, SCOPE, "amount", "trader", n).select(*SCOPE, "trader", "amount", "rank")


def top_traders_expense(led: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` traders with the largest expense amounts."""
    return _top_traders(led, _class_is(S.CLASS_EXPENSE), n)


def top_traders_revenue(led: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` traders with the largest revenue amounts."""
    return _top_traders(led, _class_is(S.CLASS_REVENUE), n)


def trader_pareto(led: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` expense traders with the cumulative share of all expense traders' total."""
    agg = led.where(_class_is(S.CLASS_EXPENSE)).groupBy(*SCOPE, trader_chart().alias("trader")).agg(
        sum0("net_amount").alias("amount")
    )
    # The total of all traders is an aggregate and the ranking keeps only the top n (a partial top-n before
    # the shuffle), so the running sum runs over at most n rows per company-year.
    totals = agg.groupBy(*SCOPE).agg(F.sum("amount").alias("_all"))
    top = _top(agg, SCOPE, "amount", "trader", n).join(totals, SCOPE)
    running = F.sum("amount").over(Window.partitionBy(*SCOPE).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    return top.select(*SCOPE, "rank", "trader", "amount", pct(running, F.col("_all")).alias("cumulative_pct"))


def traders_per_account(led: DataFrame) -> DataFrame:
    """Distinct traders per expense account (a missing trader counts once, '' once)."""
    return (
        led.where(_class_is(S.CLASS_EXPENSE))
        .groupBy(*SCOPE, "account")
        .agg(F.count_distinct(trader_chart()).cast("bigint").alias("traders"))
    )


def top5_trader_months(led: DataFrame, n: int = 5) -> DataFrame:
    """Monthly expense amounts of the ``n`` largest expense traders."""
    exp = led.where(_class_is(S.CLASS_EXPENSE)).withColumn("trader", trader_chart())
    by_month = exp.groupBy(*SCOPE, "trader", month_int().alias("month")).agg(sum0("net_amount").alias("amount"))
    totals = by_month.groupBy(*SCOPE, "trader").agg(F.sum("amount").alias("_t"))
    top = _top(totals, SCOPE, "_t", "trader", n).select(*SCOPE, "trader")
    return by_month.join(top, SCOPE + ["trader"], "left_semi").select(*SCOPE, "trader", "month", "amount")


def evidence_amount(led: DataFrame) -> DataFrame:
    """Amount per evidence kind (unknown and null as '기타')."""
    return led.groupBy(*SCOPE, evidence_chart().alias("evidence")).agg(sum0("net_amount").alias("amount"))


def evidence_count(led: DataFrame) -> DataFrame:
    """Lines and share of the company-year's lines per evidence kind."""
    agg = led.groupBy(*SCOPE, evidence_chart().alias("evidence")).agg(count_lines().alias("lines"))
    total = F.sum("lines").over(Window.partitionBy(*SCOPE))
    return agg.withColumn("share", F.col("lines").cast("double") / total.cast("double") * F.lit(100.0))


def class_evidence(led: DataFrame) -> DataFrame:
    """Amount per P&L class and evidence kind."""
    return led.groupBy(*SCOPE, "pl_class", evidence_chart().alias("evidence")).agg(sum0("net_amount").alias("amount"))


def month_evidence_count(led: DataFrame) -> DataFrame:
    """Lines with an amount per month and evidence kind."""
    return led.groupBy(*SCOPE, month_int().alias("month"), evidence_chart().alias("evidence")).agg(
        sum0("amounts").alias("lines")
    )


def payment_mix(led: DataFrame) -> DataFrame:
    """|sum| and lines by payment means (card 88, cash receipt 89, tax invoice 86, everything else other),
    with each means' share of the summed absolute amounts."""
    means = F.lit(S.OTHER_GROUP)
    for code, name in reversed(S.PAYMENT_MEANS):
        means = F.when(F.col("evidence_type") == F.lit(code), F.lit(name)).otherwise(means)
    agg = led.groupBy(*SCOPE, means.alias("means")).agg(
        F.abs(sum0("net_amount")).alias("amount"), count_lines().alias("lines")
    )
    agg = agg.where((F.col("amount") > 0) | (F.col("lines") > 0))
    total = F.sum("amount").over(Window.partitionBy(*SCOPE))
    return agg.withColumn("amount_share", pct(F.col("amount"), total))


def _card_missing(led: DataFrame) -> DataFrame:
    return led.where(F.col("evidence_type") == F.lit(S.EV_CARD_MISSING))


def card_missing_monthly(led: DataFrame) -> DataFrame:
    """Unbooked card uses per month: amount, lines, and the year's count and total on every row."""
    agg = _card_missing(led).groupBy(*SCOPE, month_int().alias("month")).agg(
        sum0("net_amount").alias("amount"), count_lines().alias("lines")
    )
    w = Window.partitionBy(*SCOPE)
    return agg.withColumn("year_lines", F.sum("lines").over(w).cast("bigint")).withColumn(
        "year_amount", F.sum("amount").over(w).cast("bigint")
    )


def card_missing_traders(led: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the largest unbooked card amounts."""
    return _top_traders(led, F.col("evidence_type") == F.lit(S.EV_CARD_MISSING), n)


def card_deduction(led: DataFrame) -> DataFrame:
    """|sum| of card (88) amounts per deduction status, rows with amount > 0 only."""
    agg = (
        led.where((F.col("evidence_type") == F.lit(S.EV_CARD)) & F.col("deduction").isNotNull())
        .groupBy(*SCOPE, "deduction")
        .agg(F.abs(sum0("net_amount")).alias("amount"))
    )
    return agg.where(F.col("amount") > 0)


def amount_boxplot(led: DataFrame) -> DataFrame:
    """Box-plot statistics of the amounts by class (판관비, 매출원가) and by month: n, quartiles (linear
    interpolation), whiskers at the most extreme values within 1.5 IQR, count of values outside them."""
    values = led.where(F.col("net_amount").isNotNull())
    by_class = values.where(F.col("pl_class").isin([S.CLASS_EXPENSE, S.CLASS_COST])).select(
        *SCOPE, F.lit("class").alias("dimension"), F.col("pl_class").alias("value"), "net_amount"
    )
    by_month = values.select(*SCOPE, F.lit("month").alias("dimension"), F.col("month").alias("value"), "net_amount")
    rows = by_class.unionByName(by_month)
    keys = SCOPE + ["dimension", "value"]
    q = exact_quantiles(rows, keys, "net_amount", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("iqr")).withColumn(
        "_hi", F.col("q3") + F.lit(1.5) * F.col("iqr")
    )
    joined = join_small(rows, q.select(*keys, "_lo", "_hi"), keys, "inner")
    x = F.col("net_amount")
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    wh = joined.groupBy(*keys).agg(
        F.min(F.when(inside, x)).alias("lower_whisker"),
        F.max(F.when(inside, x)).alias("upper_whisker"),
        count_if(~inside).alias("outliers"),
    )
    return q.join(wh, keys).select(
        *keys, "n", "q1", "median", "q3",
        F.col("lower_whisker").cast("bigint"), F.col("upper_whisker").cast("bigint"), "outliers",
    )


def large_transactions(led: DataFrame, n: int = 20, q: float = 0.99) -> DataFrame:
    """Lines at or above the ``q`` quantile of |amount| of their company-year: the first ``n`` by signed
    amount descending (ties by row_no), with the threshold."""
    values = led.where(F.col("net_amount").isNotNull()).withColumn("_abs", F.abs(F.col("net_amount")))
    th = exact_quantiles(values, SCOPE, "_abs", {"threshold": q}).select(*SCOPE, "threshold")
    cand = join_small(values, th, SCOPE, "inner").where(F.col("_abs") >= F.col("threshold"))
    w = Window.partitionBy(*SCOPE).orderBy(F.col("net_amount").desc(), F.col("row_no").asc())
    top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.select(
        *SCOPE, F.col("rank").cast("int"), "row_no", "account", trader_chart().alias("trader"), "acct_date", "net_amount", "threshold"
    )


def weekend_split(led: DataFrame) -> DataFrame:
    """Two rows per company-year: '평일' and '주말' (valid date on Saturday or Sunday) with amount and lines;
    unparsable dates count as weekdays."""
    weekend = F.coalesce(F.col("weekday") >= F.lit(5), F.lit(False))
    agg = led.groupBy(*SCOPE).agg(
        sum_if(~weekend).alias("a0"), count_if(~weekend).alias("l0"),
        sum_if(weekend).alias("a1"), count_if(weekend).alias("l1"),
    )
    rows = F.array(
        F.struct(F.lit("평일").alias("day_type"), F.col("a0").alias("amount"), F.col("l0").alias("lines")),
        F.struct(F.lit("주말").alias("day_type"), F.col("a1").alias("amount"), F.col("l1").alias("lines")),
    )
    return agg.select(*SCOPE, F.inline(rows))


def weekday_counts(led: DataFrame) -> DataFrame:
    """Seven rows per company-year, Monday..Sunday: lines on that weekday (valid dates), null when none.
    A company-year without a valid date has its seven rows too."""
    agg = led.groupBy(*SCOPE).agg(*[count_if(F.col("weekday") == F.lit(d)).alias(f"d{d}") for d in range(7)])
    rows = F.array(
        *[
            F.struct(F.lit(d).alias("weekday"), F.lit(name).alias("weekday_name"), F.nullif(F.col(f"d{d}"), F.lit(0)).alias("lines"))
            for d, name in enumerate(S.WEEKDAY_NAMES)
        ]
    )
    return agg.select(*SCOPE, F.inline(rows)).select(*SCOPE, F.col("weekday").cast("int"), "weekday_name", F.col("lines").cast("bigint"))


def amount_distribution(led: DataFrame) -> DataFrame:
    """Five rows per company-year in bucket order: lines per chart size bucket, null when none."""
    b = amount_bucket_chart()
    agg = led.groupBy(*SCOPE).agg(*[count_if(b == F.lit(name)).alias(f"b{i}") for i, name in enumerate(S.AMOUNT_BUCKETS_CHART)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("bucket"), F.lit(i + 1).alias("bucket_order"), F.nullif(F.col(f"b{i}"), F.lit(0)).alias("lines"))
            for i, name in enumerate(S.AMOUNT_BUCKETS_CHART)
        ]
    )
    return agg.select(*SCOPE, F.inline(rows)).select(*SCOPE, "bucket", F.col("bucket_order").cast("int"), F.col("lines").cast("bigint"))


def source_mix(led: DataFrame) -> DataFrame:
    """Amount and lines per source type."""
    return led.groupBy(*SCOPE, "source_type").agg(sum0("net_amount").alias("amount"), count_lines().alias("lines"))


def account_heatmap(led: DataFrame, n: int = 15) -> DataFrame:
    """Monthly amounts in millions of the ``n`` largest expense accounts, for every month present among the
    company-year's expense rows (0 when the account has none that month)."""
    exp = led.where(_class_is(S.CLASS_EXPENSE))
    by_month = exp.groupBy(*SCOPE, "account", month_int().alias("month")).agg(sum0("net_amount").alias("amount"))
    totals = by_month.groupBy(*SCOPE, "account").agg(F.sum("amount").alias("_t"))
    top = _top(totals, SCOPE, "_t", "account", n).select(*SCOPE, "account")
    months = by_month.select(*SCOPE, "month").distinct()
    dense = top.join(months, SCOPE).join(by_month, SCOPE + ["account", "month"], "left")
    return dense.select(
        *SCOPE, "account", F.col("month").cast("int"),
        (F.coalesce(F.col("amount"), F.lit(0)).cast("double") / F.lit(1e6)).alias("millions"),
    )


def cumulative_pl(led: DataFrame) -> DataFrame:
    """Revenue, cost of sales and expenses for months 1..12 with running year-to-date sums."""
    m = _monthly_rce(led)
    long = m.select(
        *SCOPE, "month",
        F.inline(F.array(
            F.struct(F.lit(S.CLASS_REVENUE).alias("pl_class"), F.col("revenue").alias("amount")),
            F.struct(F.lit(S.CLASS_COST).alias("pl_class"), F.col("cost").alias("amount")),
            F.struct(F.lit(S.CLASS_EXPENSE).alias("pl_class"), F.col("expense").alias("amount")),
        )),
    )
    w = Window.partitionBy(*SCOPE, "pl_class").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return long.select(*SCOPE, "pl_class", F.col("month").cast("int"), "amount", F.sum("amount").over(w).cast("bigint").alias("cumulative"))


def dashboard_kpis(led: DataFrame) -> DataFrame:
    """One row of headline figures per company-year."""
    agg = led.groupBy(*SCOPE).agg(
        *_rce(),
        count_lines().alias("rows"),
        F.count_distinct("trader").cast("bigint").alias("traders"),
        F.count_distinct("account").cast("bigint").alias("accounts"),
        sum_if(F.col("evidence_type") == F.lit(S.EV_CARD_MISSING), "lines").alias("card_missing_rows"),
    )
    return agg.select(
        *SCOPE, "revenue", "cost", "expense",
        (F.col("revenue") - F.col("cost") - F.col("expense")).alias("operating_profit"),
        "rows", "traders", "accounts", "card_missing_rows",
    )


# --- check SQL (DuckDB, same tables) -------------------------------------------------------------------

_RCE = """coalesce(sum(net_amount) filter (where pl_class = '매출'), 0) as revenue,
  coalesce(sum(net_amount) filter (where pl_class = '매출원가'), 0) as cost,
  coalesce(sum(net_amount) filter (where pl_class = '판관비'), 0) as expense"""

_MONTHLY_RCE = f""", pairs as (select distinct company, fiscal_year from cur),
mrce as (select p.company, p.fiscal_year, m.month,
           coalesce(x.revenue, 0) as revenue, coalesce(x.cost, 0) as cost, coalesce(x.expense, 0) as expense
         from pairs p cross join (select unnest(range(1, 13)) as month) m
         left join (select company, fiscal_year, month_int as month, {_RCE} from cur group by all) x
           on x.company = p.company and x.fiscal_year = p.fiscal_year and x.month = m.month)"""

PL_OVERVIEW_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, pl_class, coalesce(sum(net_amount), 0) as amount from cur group by all
"""

REVENUE_VS_COST_SQL = CURRENT_LEDGER_SQL + f"""
select *, revenue - cost as gross_profit, revenue - cost - expense as operating_profit
from (select company, fiscal_year, {_RCE} from cur group by all)
"""

EXPENSE_BREAKDOWN_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, account, amount,
       case when total <> 0 then amount / total * 100 end as share, total
from (select *, sum(amount) over (partition by company, fiscal_year) as total
      from (select company, fiscal_year, account, sum(amount) as amount
            from (select company, fiscal_year, case when rk <= 10 then account else '기타' end as account, amount
                  from (select *, row_number() over (partition by company, fiscal_year order by amount desc, account) as rk
                        from (select company, fiscal_year, account, coalesce(sum(net_amount), 0) as amount
                              from cur where pl_class = '판관비' group by all)))
            group by company, fiscal_year, account))
"""

COST_STRUCTURE_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, account, coalesce(sum(net_amount), 0) as amount from cur where pl_class = '매출원가' group by all
"""

PROFIT_MARGIN_SQL = CURRENT_LEDGER_SQL + _MONTHLY_RCE + """
select company, fiscal_year, month,
  case when revenue <> 0 then (revenue - cost) / revenue * 100 when revenue - cost = 0 then 0.0
       when revenue - cost > 0 then 'inf'::double else '-inf'::double end as gross_margin,
  case when revenue <> 0 then (revenue - cost - expense) / revenue * 100 when revenue - cost - expense = 0 then 0.0
       when revenue - cost - expense > 0 then 'inf'::double else '-inf'::double end as operating_margin
from mrce
"""

MONTHLY_PL_SQL = CURRENT_LEDGER_SQL + _MONTHLY_RCE + """
select company, fiscal_year, month, revenue, cost, expense from mrce
"""

MONTHLY_REVENUE_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, month_int as month, account, coalesce(sum(net_amount), 0) as amount
from cur where pl_class = '매출' group by all
"""

MONTHLY_EXPENSE_SQL = CURRENT_LEDGER_SQL + """,
e as (select company, fiscal_year, account, month_int as month, coalesce(sum(net_amount), 0) as amount
      from cur where pl_class = '판관비' group by all),
t as (select company, fiscal_year, account from (
        select *, row_number() over (partition by company, fiscal_year order by tot desc, account) as rk
        from (select company, fiscal_year, account, sum(amount) as tot from e group by all)) where rk <= 5),
months as (select distinct company, fiscal_year, month from e),
names as (select company, fiscal_year, account from t union select distinct company, fiscal_year, '기타' from e),
g as (select e.company, e.fiscal_year, e.month, case when t.account is null then '기타' else e.account end as account,
             sum(e.amount) as amount
      from e left join t using (company, fiscal_year, account) group by all)
select m.company, m.fiscal_year, m.month, n.account, coalesce(g.amount, 0) as amount
from months m join names n using (company, fiscal_year)
left join g on g.company = m.company and g.fiscal_year = m.fiscal_year and g.month = m.month and g.account = n.account
"""

MONTHLY_COUNT_SQL = CURRENT_LEDGER_SQL + """
select *, avg(lines) over (partition by company, fiscal_year) as mean_lines
from (select company, fiscal_year, month_int as month, count(*) as lines from cur group by all)
"""

MONTHLY_AVG_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, month_int as month, avg(net_amount) as mean from cur group by all
"""

def _top_traders_sql(cond: str, n: int) -> str:
    return CURRENT_LEDGER_SQL + f"""
select company, fiscal_year, trader, amount, rank from (
  select *, row_number() over (partition by company, fiscal_year order by amount desc, trader) as rank
  from (select company, fiscal_year, trader_chart as trader, coalesce(sum(net_amount), 0) as amount
        from cur where {cond} group by all))
where rank <= {n}
"""


TOP_TRADERS_EXPENSE_SQL = _top_traders_sql("pl_class = '판관비'", 10)
TOP_TRADERS_REVENUE_SQL = _top_traders_sql("pl_class = '매출'", 10)
CARD_MISSING_TRADERS_SQL = _top_traders_sql("evidence_type = 88.5", 10)

TRADER_PARETO_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, rank, trader, amount,
       case when all_t <> 0 then sum(amount) over (partition by company, fiscal_year order by rank
                                                   rows between unbounded preceding and current row) / all_t * 100 end as cumulative_pct
from (select *, row_number() over (partition by company, fiscal_year order by amount desc, trader) as rank,
             sum(amount) over (partition by company, fiscal_year) as all_t
      from (select company, fiscal_year, trader_chart as trader, coalesce(sum(net_amount), 0) as amount
            from cur where pl_class = '판관비' group by all))
qualify rank <= 20
"""

TRADERS_PER_ACCOUNT_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, account, count(distinct trader_chart) as traders from cur where pl_class = '판관비' group by all
"""

TOP5_TRADER_MONTHS_SQL = CURRENT_LEDGER_SQL + """,
e as (select company, fiscal_year, trader_chart as trader, month_int as month, coalesce(sum(net_amount), 0) as amount
      from cur where pl_class = '판관비' group by all),
t as (select company, fiscal_year, trader from (
        select *, row_number() over (partition by company, fiscal_year order by tot desc, trader) as rk
        from (select company, fiscal_year, trader, sum(amount) as tot from e group by all)) where rk <= 5)
select e.* from e semi join t using (company, fiscal_year, trader)
"""

EVIDENCE_AMOUNT_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, evidence_chart as evidence, coalesce(sum(net_amount), 0) as amount from cur group by all
"""

EVIDENCE_COUNT_SQL = CURRENT_LEDGER_SQL + """
select *, lines / sum(lines) over (partition by company, fiscal_year) * 100 as share
from (select company, fiscal_year, evidence_chart as evidence, count(*) as lines from cur group by all)
"""

CLASS_EVIDENCE_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, pl_class, evidence_chart as evidence, coalesce(sum(net_amount), 0) as amount from cur group by all
"""

MONTH_EVIDENCE_COUNT_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, month_int as month, evidence_chart as evidence, count(net_amount) as lines from cur group by all
"""

PAYMENT_MIX_SQL = CURRENT_LEDGER_SQL + """
select *, case when sum(amount) over (partition by company, fiscal_year) <> 0
               then amount / sum(amount) over (partition by company, fiscal_year) * 100 end as amount_share
from (select company, fiscal_year,
        case when evidence_type = 88 then '카드' when evidence_type = 89 then '현금영수증'
             when evidence_type = 86 then '세금계산서' else '기타' end as means,
        abs(coalesce(sum(net_amount), 0)) as amount, count(*) as lines
      from cur group by all)
where amount > 0 or lines > 0
"""

CARD_MISSING_MONTHLY_SQL = CURRENT_LEDGER_SQL + """
select *, sum(lines) over (partition by company, fiscal_year) as year_lines,
       sum(amount) over (partition by company, fiscal_year) as year_amount
from (select company, fiscal_year, month_int as month, coalesce(sum(net_amount), 0) as amount, count(*) as lines
      from cur where evidence_type = 88.5 group by all)
"""

CARD_DEDUCTION_SQL = CURRENT_LEDGER_SQL + """
select * from (select company, fiscal_year, deduction, abs(coalesce(sum(net_amount), 0)) as amount
               from cur where evidence_type = 88 and deduction is not null group by all)
where amount > 0
"""

AMOUNT_BOXPLOT_SQL = CURRENT_LEDGER_SQL + """,
r as (select company, fiscal_year, 'class' as dimension, pl_class as value, net_amount from cur
      where net_amount is not null and pl_class in ('판관비', '매출원가')
      union all
      select company, fiscal_year, 'month', month, net_amount from cur where net_amount is not null),
q as (select company, fiscal_year, dimension, value, count(*) as n,
        quantile_cont(net_amount, 0.25) as q1, quantile_cont(net_amount, 0.5) as median,
        quantile_cont(net_amount, 0.75) as q3
      from r group by all)
select q.company, q.fiscal_year, q.dimension, q.value, n, q1, median, q3,
       min(net_amount) filter (where net_amount >= q1 - 1.5 * (q3 - q1) and net_amount <= q3 + 1.5 * (q3 - q1)) as lower_whisker,
       max(net_amount) filter (where net_amount >= q1 - 1.5 * (q3 - q1) and net_amount <= q3 + 1.5 * (q3 - q1)) as upper_whisker,
       count(*) filter (where net_amount < q1 - 1.5 * (q3 - q1) or net_amount > q3 + 1.5 * (q3 - q1)) as outliers
from q join r using (company, fiscal_year, dimension, value)
group by q.company, q.fiscal_year, q.dimension, q.value, n, q1, median, q3
"""

LARGE_TRANSACTIONS_SQL = CURRENT_LEDGER_SQL + """,
th as (select company, fiscal_year, quantile_cont(abs(net_amount), 0.99) as threshold
       from cur where net_amount is not null group by all)
select company, fiscal_year, rank, row_no, account, trader, acct_date, net_amount, threshold from (
  select c.company, c.fiscal_year, row_no, account, trader_chart as trader, acct_date, net_amount, threshold,
         row_number() over (partition by c.company, c.fiscal_year order by net_amount desc, row_no) as rank
  from cur c join th using (company, fiscal_year)
  where net_amount is not null and abs(net_amount) >= threshold)
where rank <= 20
"""

WEEKEND_SPLIT_SQL = CURRENT_LEDGER_SQL + """,
pairs as (select distinct company, fiscal_year from cur),
d as (select company, fiscal_year, case when weekday >= 5 then '주말' else '평일' end as day_type,
             coalesce(sum(net_amount), 0) as amount, count(*) as lines from cur group by all)
select p.company, p.fiscal_year, t.day_type, coalesce(d.amount, 0) as amount, coalesce(d.lines, 0) as lines
from pairs p cross join (values ('평일'), ('주말')) t(day_type)
left join d on d.company = p.company and d.fiscal_year = p.fiscal_year and d.day_type = t.day_type
"""

WEEKDAY_COUNTS_SQL = CURRENT_LEDGER_SQL + """,
pairs as (select distinct company, fiscal_year from cur),
d as (select company, fiscal_year, weekday, count(*) as lines from cur where acct_dt is not null group by all)
select p.company, p.fiscal_year, w.weekday, w.weekday_name, d.lines
from pairs p cross join (values (0, '월'), (1, '화'), (2, '수'), (3, '목'), (4, '금'), (5, '토'), (6, '일')) w(weekday, weekday_name)
left join d on d.company = p.company and d.fiscal_year = p.fiscal_year and d.weekday = w.weekday
"""

AMOUNT_DISTRIBUTION_SQL = CURRENT_LEDGER_SQL + """,
pairs as (select distinct company, fiscal_year from cur),
d as (select company, fiscal_year,
        case when net_amount is null then '500만 이상' when abs(net_amount) < 100000 then '10만 미만'
             when abs(net_amount) < 500000 then '10~50만' when abs(net_amount) < 1000000 then '50~100만'
             when abs(net_amount) < 5000000 then '100~500만' else '500만 이상' end as bucket, count(*) as lines
      from cur group by all)
select p.company, p.fiscal_year, b.bucket, b.bucket_order, d.lines
from pairs p cross join (values ('10만 미만', 1), ('10~50만', 2), ('50~100만', 3), ('100~500만', 4), ('500만 이상', 5)) b(bucket, bucket_order)
left join d on d.company = p.company and d.fiscal_year = p.fiscal_year and d.bucket = b.bucket
"""

SOURCE_MIX_SQL = CURRENT_LEDGER_SQL + """
select company, fiscal_year, source_type, coalesce(sum(net_amount), 0) as amount, count(*) as lines from cur group by all
"""

ACCOUNT_HEATMAP_SQL = CURRENT_LEDGER_SQL + """,
e as (select company, fiscal_year, account, month_int as month, coalesce(sum(net_amount), 0) as amount
      from cur where pl_class = '판관비' group by all),
t as (select company, fiscal_year, account from (
        select *, row_number() over (partition by company, fiscal_year order by tot desc, account) as rk
        from (select company, fiscal_year, account, sum(amount) as tot from e group by all)) where rk <= 15),
months as (select distinct company, fiscal_year, month from e)
select t.company, t.fiscal_year, t.account, m.month, coalesce(e.amount, 0) / 1e6 as millions
from t join months m using (company, fiscal_year)
left join e on e.company = t.company and e.fiscal_year = t.fiscal_year and e.account = t.account and e.month = m.month
"""

CUMULATIVE_PL_SQL = CURRENT_LEDGER_SQL + _MONTHLY_RCE + """,
l as (select company, fiscal_year, month, '매출' as pl_class, revenue as amount from mrce
      union all select company, fiscal_year, month, '매출원가', cost from mrce
      union all select company, fiscal_year, month, '판관비', expense from mrce)
select company, fiscal_year, pl_class, month, amount,
       sum(amount) over (partition by company, fiscal_year, pl_class order by month) as cumulative
from l
"""

DASHBOARD_KPIS_SQL = CURRENT_LEDGER_SQL + f"""
select company, fiscal_year, revenue, cost, expense, revenue - cost - expense as operating_profit, rows, traders, accounts,
       card_missing_rows
from (select company, fiscal_year, {_RCE}, count(*) as rows, count(distinct trader) as traders,
        count(distinct account) as accounts, count(*) filter (where evidence_type = 88.5) as card_missing_rows
      from cur group by all)
"""
