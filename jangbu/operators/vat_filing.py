"""What is filed with a VAT return, and the check of the slip register against the journal before it.

The register can hold a slip several times; its first export, the row with the lowest ``sq_vat``, counts. A slip is
(company, da_date, no_acct), a key that spreads evenly even when one company holds most slips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import acct_dt, is_blank, sum0
from jangbu.operators.journal import CREDIT, DEBIT, SLIP_KEY
from jangbu.operators.vat import PURCHASE, SALE

# ty_mth2 of tax invoices, by the side of the return on which they are listed.
ISSUED, RECEIVED = [11, 12, 25], [51, 52, 54, 55]
# ty_mth2 of purchases whose VAT can't be claimed.
NOT_CLAIMED = [53, 54, 58, 60, 62]
# VAT paid and VAT received.
VAT_ACCOUNTS = ["13500", "25500"]


def first_exports(vat_slips: DataFrame, fields: list[str]) -> DataFrame:
    """One row for each slip with the ``fields`` of its first export."""
    first = vat_slips.groupBy(*SLIP_KEY).agg(F.min_by(F.struct(*fields), "sq_vat").alias("_first"))
    return first.select(*SLIP_KEY, "_first.*")


def undated_slips(vat_slips: DataFrame) -> DataFrame:
    """Rows that belong to no quarter, since their date isn't a valid yyyyMMdd date."""
    return vat_slips.where(acct_dt("da_date").isNull())


def tax_invoice_totals(vat_slips: DataFrame) -> DataFrame:
    """Number, supply and VAT of the tax invoices per counterparty and quarter, issued (매출) and received (매입), electronic and paper.
    Invoices whose VAT can't be claimed are listed too."""
    day = acct_dt("da_date")
    slips = first_exports(vat_slips.where(day.isNotNull()), ["ty_mth2", "cd_trade", "dt_send", "no_ntsappr", "mn_mnam", "mn_vat"])
    side = F.when(F.col("ty_mth2").isin(ISSUED), "매출").when(F.col("ty_mth2").isin(RECEIVED), "매입")
    electronic = F.when(is_blank("dt_send") & is_blank("no_ntsappr"), "N").otherwise("Y")
    return (
        slips.withColumn("side", side).where("side is not null")
        .groupBy("company", F.year(day).alias("fiscal_year"), F.quarter(day).alias("quarter"), "side", "cd_trade", electronic.alias("e_invoice"))
        .agg(F.count(F.lit(1)).alias("invoices"), sum0("mn_mnam").alias("supply"), sum0("mn_vat").alias("vat"))
    )


def vat_journal_check(vat_slips: DataFrame, journal: DataFrame) -> DataFrame:
    """Each slip of the register and each other sales or purchase slip of the journal, with total and VAT on both sides and the result:
    ok, differs, unposted (not in the journal) or unregistered (not in the register). VAT is signed: received above 0, claimed
    below 0, and 0 where it can't be claimed."""
    fields = F.struct("ty_mth", "ty_mth2", "cd_notdedct", "mn_sum", "mn_vat")
    nothing = F.lit(None).cast("bigint")
    register = vat_slips.select(*SLIP_KEY, "sq_vat", fields.alias("slip"), nothing.alias("total"), nothing.alias("vat"))
    in_vat_account = F.coalesce(F.col("cd_acctit").isin(VAT_ACCOUNTS), F.lit(False))
    vat = F.when(in_vat_account, F.coalesce(CREDIT, F.lit(0)) - F.coalesce(DEBIT, F.lit(0))).otherwise(0)
    lines = journal.groupBy(*SLIP_KEY).agg(sum0(DEBIT).alias("total"), F.sum(vat).cast("bigint").alias("vat"))
    posted = lines.select(*SLIP_KEY, nothing.alias("sq_vat"), F.lit(None).cast(register.schema["slip"].dataType).alias("slip"), "total", "vat")
    both = register.unionByName(posted).groupBy(*SLIP_KEY).agg(
        F.min_by("slip", "sq_vat").alias("slip"), F.max("total").alias("journal_total"), F.max("vat").alias("journal_vat")
    )

    unclaimed = F.coalesce(F.col("slip.ty_mth2").isin(NOT_CLAIMED), F.lit(False)) | ~is_blank(F.col("slip.cd_notdedct"))
    register_vat = (
        F.when(F.col("slip.ty_mth") == SALE, F.col("slip.mn_vat"))
        .when((F.col("slip.ty_mth") == PURCHASE) & unclaimed, 0)
        .when(F.col("slip.ty_mth") == PURCHASE, -F.col("slip.mn_vat"))
    )
    same = F.abs("register_total").eqNullSafe(F.abs("journal_total")) & F.col("register_vat").eqNullSafe(F.col("journal_vat"))
    result = (
        F.when(F.col("journal_total").isNull(), "unposted").when(F.col("slip").isNull(), "unregistered").when(same, "ok").otherwise("differs")
    )
    return (
        both.where(F.col("slip").isNotNull() | (F.col("no_acct") >= S.VAT_SLIP_NO_MIN))
        .withColumns({"register_total": F.col("slip.mn_sum"), "register_vat": register_vat.cast("bigint")})
        .select(*SLIP_KEY, "register_total", "journal_total", "register_vat", "journal_vat", result.alias("result"))
    )


_FIRST = "s as (select * from vat_slips qualify row_number() over (partition by company, da_date, no_acct order by sq_vat) = 1)"

TAX_INVOICE_TOTALS_SQL = f"""
with {_FIRST},
t as (
  select *, cast(case when regexp_full_match(da_date, '[0-9]{{8}}') then try_strptime(da_date, '%Y%m%d') end as date) as d,
         case when ty_mth2 in (11, 12, 25) then '매출' when ty_mth2 in (51, 52, 54, 55) then '매입' end as side
  from s)
select company, year(d) as fiscal_year, quarter(d) as quarter, side, cd_trade,
       if(trim(coalesce(dt_send, '')) <> '' or trim(coalesce(no_ntsappr, '')) <> '', 'Y', 'N') as e_invoice,
       count(*) as invoices, coalesce(sum(mn_mnam), 0) as supply, coalesce(sum(mn_vat), 0) as vat
from t where d is not null and side is not null group by all
"""

VAT_JOURNAL_CHECK_SQL = f"""
with {_FIRST},
r as (
  select company, da_date, no_acct, true as registered, mn_sum as register_total,
         case when ty_mth = 1 then mn_vat when ty_mth2 in (53, 54, 58, 60, 62) or trim(coalesce(cd_notdedct, '')) <> '' then 0 else -mn_vat end as register_vat
  from s),
l as (
  select company, da_date, no_acct, coalesce(sum(mn_bungae1), 0) as journal_total,
         coalesce(sum(mn_bungae2 - mn_bungae1) filter (where cd_acctit in ('13500', '25500')), 0) as journal_vat
  from journal_lines group by all)
select coalesce(r.company, l.company) as company, coalesce(r.da_date, l.da_date) as da_date, coalesce(r.no_acct, l.no_acct) as no_acct,
       register_total, journal_total, register_vat, journal_vat,
       case when journal_total is null then 'unposted' when registered is null then 'unregistered'
            when abs(register_total) = abs(journal_total) and register_vat = journal_vat then 'ok' else 'differs' end as result
from r full join l on r.company is not distinct from l.company and r.da_date is not distinct from l.da_date and r.no_acct is not distinct from l.no_acct
where registered or l.no_acct >= 50000
"""
