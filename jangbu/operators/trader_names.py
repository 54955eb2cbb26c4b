"""One name for all spellings of a counterparty, so that reports don't split its amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jangbu.functions.derive import count_lines, sum0
from jangbu.functions.joins import join_small
from jangbu.sources.ledger import CURRENT_LEDGER_SQL, SCOPE

# Full-width characters U+FF01 to U+FF5E stand for the printing ASCII characters in the same order.
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
ORDINARY = "".join(map(chr, range(0x21, 0x7F)))
COMPANY_SIGN = "㈜"
COMPANY_MARKS = ["주식회사", "(주)"]


def trader_key(trader: str | Column = "trader") -> Column:
    """What stays equal in all spellings: no full-width forms, capitals, white space or company marks; '' for null."""
    key = F.translate(trader, FULL_WIDTH, ORDINARY)
    key = F.regexp_replace(F.lower(F.replace(key, F.lit(COMPANY_SIGN), F.lit(COMPANY_MARKS[-1]))), r"(?U)\s", "")
    for mark in COMPANY_MARKS:
        key = F.replace(key, F.lit(mark), F.lit(""))
    return F.coalesce(key, F.lit(""))


def trader_master(led: DataFrame) -> DataFrame:
    """One row per company-year and trader key: the spelling used most (ties to the lowest), the number of spellings and of
    trader codes, lines and amount. Lines without a name share the key '' and have no spelling.

    Lines are counted per spelling and code first, so a dominant trader is a few rows from then on."""
    keys = [*SCOPE, "trader_key"]
    spelled = led.groupBy(*SCOPE, trader_key().alias("trader_key"), "trader", F.nullif("trader_code", F.lit("")).alias("code")).agg(
        count_lines().alias("lines"), sum0("net_amount").alias("amount")
    )
    names = spelled.where("trader is not null").groupBy(*keys, "trader").agg(F.sum("lines").alias("lines"))
    used = names.groupBy(*keys).agg(
        F.min(F.struct((-F.col("lines")).alias("less"), "trader")).getField("trader").alias("trader"), F.count(F.lit(1)).alias("spellings")
    )
    codes = spelled.where("code is not null").select(*keys, "code").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("codes"))
    sums = spelled.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    return sums.join(used, keys, "left").join(codes, keys, "left").select(
        *keys, F.when(F.col("trader_key") != "", F.col("trader")).alias("trader"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("spellings", "codes", "lines", "amount")],
    )


def trader_map(led: DataFrame, master: DataFrame) -> DataFrame:
    """The key and the common name of each stored spelling: company, fiscal_year, trader, trader_key, name."""
    spellings = led.where("trader is not null").select(*SCOPE, "trader").distinct().withColumn("trader_key", trader_key())
    return spellings.join(master.select(*SCOPE, "trader_key", F.col("trader").alias("name")), [*SCOPE, "trader_key"]).select(
        *SCOPE, "trader", "trader_key", "name"
    )


def with_common_names(led: DataFrame, names: DataFrame) -> DataFrame:
    """``led`` with each trader under its common name, for any trader report. ``names`` comes from ``trader_map``."""
    from jangbu.functions.derive import trader_filled

    joined = join_small(led, names.select(*SCOPE, "trader", "name"), [*SCOPE, "trader"], "left").withColumn("trader", F.col("name"))
    return joined.withColumn("trader_filled", trader_filled()).select(led.columns)


TRADER_MASTER_SQL = CURRENT_LEDGER_SQL + f""", k as (
  select *, coalesce(replace(replace(regexp_replace(lower(replace(translate(trader, '{FULL_WIDTH}', '{ORDINARY.replace("'", "''")}'), '㈜', '(주)')),
                     '[\\s\\x0B\\x{{85}}\\p{{Z}}]', '', 'g'), '주식회사', ''), '(주)', ''), '') as trader_key
  from cur),
n as (select company, fiscal_year, trader_key, trader,
             row_number() over (partition by company, fiscal_year, trader_key order by count(*) desc, trader) as r
      from k where trader is not null group by company, fiscal_year, trader_key, trader)
select k.company, k.fiscal_year, k.trader_key, if(k.trader_key = '', null, any_value(n.trader)) as trader, count(distinct k.trader) as spellings,
       count(distinct nullif(k.trader_code, '')) as codes, count(*) as lines, coalesce(sum(k.net_amount), 0) as amount
from k left join n on n.company = k.company and n.fiscal_year = k.fiscal_year and n.trader_key = k.trader_key and n.r = 1
group by k.company, k.fiscal_year, k.trader_key
"""
