"""VAT return figures from the sales/purchase slip register.

A VAT return is filed per company and quarter from the slip register: output VAT on sales, input VAT on
purchases, and the part of the input VAT that may not be deducted (a purchase slip with a non-deduction
reason code). The register can hold a slip twice (exported again under a new ``sq_vat``); each slip counts
once, as its first export.

The register is reduced to one row per slip with a hash aggregate keyed by the slip (company, da_date,
no_acct), which spreads evenly even when one company holds most slips, and the quarter figures are an
aggregate of those slips. Slips whose date does not parse keep a null year and quarter rather than being
dropped, so the quarters and the unplaced rest add up to the whole register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jangbu.functions.derive import count_if, is_blank, sum_if
from jangbu.operators.journal import SLIP_KEY, fiscal_year_of, month_of

# ty_mth of the register: 1 = sale, 2 = purchase.
SALE, PURCHASE = 1, 2
# ty_mth2 of purchases whose VAT is never deductible.
NONDEDUCTIBLE_TYPE = 54

VAT_RETURN_COLUMNS = [
    "company", "fiscal_year", "quarter", "slips",
    "sales_slips", "sales_supply", "sales_vat",
    "purchase_slips", "purchase_supply", "purchase_vat",
    "deductible_vat", "nondeductible_slips", "nondeductible_vat",
    "electronic_slips", "payable_vat",
]


def first_export_per_slip(vat_slips: DataFrame) -> DataFrame:
    """One row per slip key with the fields of its lowest ``sq_vat`` (the first export of the slip)."""
    fields = ["ty_mth", "ty_mth2", "mn_mnam", "mn_vat", "no_ntsappr", "cd_notdedct"]
    first = vat_slips.groupBy(*SLIP_KEY).agg(F.min_by(F.struct(*fields), F.col("sq_vat")).alias("_s"))
    return first.select(*SLIP_KEY, *[F.col(f"_s.{f}").alias(f) for f in fields])


def vat_return_summary(vat_slips: DataFrame) -> DataFrame:
    """Per company, year and quarter of the slip date: slip counts, supply and VAT amounts of sales and
    purchases, deductible and non-deductible input VAT, electronically issued slips and the VAT payable
    (output VAT minus deductible input VAT). Missing amounts count as 0."""
    month = month_of("da_date")
    slips = first_export_per_slip(vat_slips).select(
        "company",
        fiscal_year_of("da_date").alias("fiscal_year"),
        F.when(month.between(1, 12), ((month - F.lit(1)) / F.lit(3)).cast("int") + F.lit(1)).alias("quarter"),
        "ty_mth", "ty_mth2", "mn_mnam", "mn_vat", "no_ntsappr", "cd_notdedct",
    )
    sale = F.coalesce(F.col("ty_mth") == F.lit(SALE), F.lit(False))
    purchase = F.coalesce(F.col("ty_mth") == F.lit(PURCHASE), F.lit(False))
    nondeduct = purchase & (~is_blank("cd_notdedct") | F.coalesce(F.col("ty_mth2") == F.lit(NONDEDUCTIBLE_TYPE), F.lit(False)))
    out = slips.groupBy("company", "fiscal_year", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("slips"),
        count_if(sale).alias("sales_slips"),
        sum_if(sale, "mn_mnam").alias("sales_supply"),
        sum_if(sale, "mn_vat").alias("sales_vat"),
        count_if(purchase).alias("purchase_slips"),
        sum_if(purchase, "mn_mnam").alias("purchase_supply"),
        sum_if(purchase, "mn_vat").alias("purchase_vat"),
        sum_if(purchase & ~nondeduct, "mn_vat").alias("deductible_vat"),
        count_if(nondeduct).alias("nondeductible_slips"),
        sum_if(nondeduct, "mn_vat").alias("nondeductible_vat"),
        count_if(~is_blank("no_ntsappr")).alias("electronic_slips"),
    )
    return out.withColumn("payable_vat", (F.col("sales_vat") - F.col("deductible_vat")).cast("bigint")).select(
        *VAT_RETURN_COLUMNS
    )


# DuckDB SQL stating the same figures over the ``vat_slips`` table.
VAT_RETURN_SUMMARY_SQL = r"""
with s as (
  select company, da_date, no_acct,
         arg_min((ty_mth, mn_mnam, mn_vat, no_ntsappr, cd_notdedct, ty_mth2), sq_vat) as f
  from vat_slips group by company, da_date, no_acct
), t as (
  select company,
         try_cast(substr(da_date, 1, 4) as int) as fiscal_year,
         try_cast(substr(da_date, 5, 2) as int) as m,
         f[1] as ty_mth, f[2] as mn_mnam, f[3] as mn_vat, f[4] as no_ntsappr, f[5] as cd_notdedct,
         coalesce(f[1] = 2, false) and (coalesce(trim(f[5]), '') <> '' or coalesce(f[6] = 54, false)) as nd
  from s
), q as (
  select company, fiscal_year,
         case when m between 1 and 12 then cast(floor((m - 1) / 3) as int) + 1 end as quarter,
         count(*) as slips,
         count(*) filter (where ty_mth = 1) as sales_slips,
         coalesce(sum(mn_mnam) filter (where ty_mth = 1), 0) as sales_supply,
         coalesce(sum(mn_vat) filter (where ty_mth = 1), 0) as sales_vat,
         count(*) filter (where ty_mth = 2) as purchase_slips,
         coalesce(sum(mn_mnam) filter (where ty_mth = 2), 0) as purchase_supply,
         coalesce(sum(mn_vat) filter (where ty_mth = 2), 0) as purchase_vat,
         coalesce(sum(mn_vat) filter (where ty_mth = 2 and not nd), 0) as deductible_vat,
         count(*) filter (where nd) as nondeductible_slips,
         coalesce(sum(mn_vat) filter (where nd), 0) as nondeductible_vat,
         count(*) filter (where no_ntsappr is not null and trim(no_ntsappr) <> '') as electronic_slips
  from t group by all
)
select *, sales_vat - deductible_vat as payable_vat from q
"""
