"""Card uses against the books: which journal line booked each use, and which account an open use most likely belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import is_blank, pct
from jangbu.functions.joins import join_small
from jangbu.functions.numbering import numbered

BOOKED, DELETED = 2, 6
OPEN_STATUSES = [1, 5]


def card_journal_match(card_slips: DataFrame, journal: DataFrame) -> DataFrame:
    """The journal line that booked each card use (deleted ones left out), each line serving one use at most.

    A line fits a use by company, date, card account and amount. Where several fit, both sides are numbered and equal numbers
    go together: uses marked as booked first, then by key, and lines by key. result: a booked use is 'ok' or 'missing' (no line
    left for it), any other 'double' (in the books although marked as not booked) or 'open'."""
    fit = ["company", "_date", "_account", "_amount"]
    uses = card_slips.where(F.col("ty_jungstat").isNull() | (F.col("ty_jungstat") != DELETED)).select(
        "sq_sbook", "company", "ty_jungstat", F.col("mn_total").cast("bigint").alias("mn_total"), F.col("da_sbook").alias("_date"),
        F.col("cd_acctit_dae").alias("_account"), F.col("mn_total").cast("bigint").alias("_amount"),
        (~F.col("ty_jungstat").eqNullSafe(F.lit(BOOKED))).alias("_later"),
    )
    lines = journal.where(F.col("no_exter2") == int(S.EV_CARD)).select(
        "key_acctit", "company", F.col("da_date").alias("_date"), F.col("cd_acctit").alias("_account"),
        (F.col("mn_bungae2") - F.col("mn_bungae1")).cast("bigint").alias("_amount"),
    )
    pairs = numbered(uses, fit, ["_later", "sq_sbook"], "_n").join(numbered(lines, fit, ["key_acctit"], "_n"), [*fit, "_n"], "left")
    taken = F.col("key_acctit").isNotNull()
    result = F.when(F.col("_later"), F.when(taken, "double").otherwise("open")).otherwise(F.when(taken, "ok").otherwise("missing"))
    return pairs.select("sq_sbook", "company", "ty_jungstat", "mn_total", "key_acctit", result.alias("result"))


def unmatched_lines(matches: DataFrame, journal: DataFrame, card_slips: DataFrame) -> DataFrame:
    """Journal lines with card evidence on the accounts that card uses are credited to, but taken by no use in ``matches``."""
    accounts = card_slips.select(F.col("cd_acctit_dae").alias("cd_acctit")).where("cd_acctit is not null").distinct()
    lines = join_small(journal.where(F.col("no_exter2") == int(S.EV_CARD)), accounts, "cd_acctit", "left_semi")
    return lines.join(matches.select("key_acctit").where("key_acctit is not null"), "key_acctit", "left_anti").select(journal.columns)


def card_account_suggestions(card_slips: DataFrame) -> DataFrame:
    """The expense account most often booked before for each open card use that has none.

    The same merchant in the same company decides ('company'), else the merchant in any company ('merchant'), else the kind of
    business ('category'); ties go to the lower code. share: percent of the uses of that basis with that account.

    Booked uses are counted per merchant, business and account first, so a very common merchant is a few rows in each lookup."""
    merchant = F.when(~is_blank("nm_trade"), F.trim("nm_trade")).alias("merchant")
    category = F.when(~is_blank("bizcate"), F.col("bizcate")).alias("category")
    booked = card_slips.where((F.col("ty_jungstat") == BOOKED) & ~is_blank("cd_acctit_cha"))
    counts = booked.groupBy("company", merchant, category, F.col("cd_acctit_cha").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    out = card_slips.where(F.col("ty_jungstat").isin(OPEN_STATUSES) & is_blank("cd_acctit_cha")).select("sq_sbook", "company", merchant, category)
    bases = {"company": ["company", "merchant"], "merchant": ["merchant"], "category": ["category"]}
    for basis, keys in bases.items():
        per_code = counts.dropna(subset=keys).groupBy(*keys, "code").agg(F.sum("n").alias("n"))
        # The greatest count, and of equal ones the lower code, is the least pair of -count and code.
        best = per_code.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("less"), "code")).alias("best"), F.sum("n").alias("all"))
        found = F.struct("best.code", F.lit(basis).alias("basis"), (-F.col("best.less")).alias("uses"), "all")
        out = join_small(out, best.select(*keys, found.alias(f"by_{basis}")), keys, "left")
    first = out.select("sq_sbook", "company", F.coalesce(*[f"by_{basis}" for basis in bases]).alias("s"))
    return first.select(
        "sq_sbook", "company", F.col("s.code").alias("cd_acctit"), "s.basis", F.coalesce("s.uses", F.lit(0)).cast("bigint").alias("uses"),
        pct(F.col("s.uses"), F.col("s.all")).alias("share"),
    )


# --- check SQL (DuckDB, same tables) -------------------------------------------------------------------

CARD_JOURNAL_MATCH_SQL = """
with u as (
  select *, row_number() over (partition by company, da_sbook, cd_acctit_dae, mn_total
                               order by ty_jungstat is distinct from 2, sq_sbook) as n
  from card_slips where ty_jungstat is distinct from 6),
l as (
  select *, mn_bungae2 - mn_bungae1 as amount,
         row_number() over (partition by company, da_date, cd_acctit, mn_bungae2 - mn_bungae1 order by key_acctit) as n
  from journal_lines where no_exter2 = 88)
select u.sq_sbook, u.company, u.ty_jungstat, u.mn_total, l.key_acctit,
       case when u.ty_jungstat = 2 then if(l.key_acctit is null, 'missing', 'ok')
            else if(l.key_acctit is null, 'open', 'double') end as result
from u left join l on l.company = u.company and l.da_date = u.da_sbook and l.cd_acctit = u.cd_acctit_dae
                  and l.amount = u.mn_total and l.n = u.n
"""

CARD_ACCOUNT_SUGGESTIONS_SQL = """
with h as (
  select company, nullif(trim(nm_trade), '') as merchant, nullif(trim(bizcate), '') is not null as has_category, bizcate, cd_acctit_cha as code
  from card_slips where ty_jungstat = 2 and trim(cd_acctit_cha) <> ''),
o as (
  select sq_sbook, company, nullif(trim(nm_trade), '') as merchant, bizcate from card_slips
  where ty_jungstat in (1, 5) and coalesce(trim(cd_acctit_cha), '') = ''),
hits as (
  select o.sq_sbook, h.code, 1 as level from o join h on h.company = o.company and h.merchant = o.merchant
  union all select o.sq_sbook, h.code, 2 from o join h on h.merchant = o.merchant
  union all select o.sq_sbook, h.code, 3 from o join h on h.has_category and h.bizcate = o.bizcate),
ranked as (
  select sq_sbook, level, code, count(*) as uses, sum(count(*)) over (partition by sq_sbook, level) as total,
         row_number() over (partition by sq_sbook order by level, count(*) desc, code) as r
  from hits group by sq_sbook, level, code)
select o.sq_sbook, o.company, r.code as cd_acctit, ['company', 'merchant', 'category'][r.level] as basis,
       coalesce(r.uses, 0) as uses, r.uses / r.total * 100 as share
from o left join ranked r on r.sq_sbook = o.sq_sbook and r.r = 1
"""
