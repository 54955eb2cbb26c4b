"""The merged ledger, made from the raw tables: journal lines with their slip's VAT fields, and card uses not in the books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.joins import join_small
from jangbu.functions.numbering import numbered
from jangbu.operators.card_booking import card_journal_match
from jangbu.operators.journal import SLIP_KEY, card_unreflected, classified, vat_slip_per_key
from jangbu.sources.ledger import LEDGER_SCHEMA, SCOPE


def build_merged_ledger(journal: DataFrame, vat_slips: DataFrame, card_slips: DataFrame, account_codes: DataFrame, made_at: str) -> DataFrame:
    """Ledger rows as an export file would hold them, with the key of the journal line or card use (``line_key``).

    Inventory purchases stand under the cost account that they are costed to at once: its code ends in 1 and it has the name of the
    account that ends in 0. Card uses marked as not booked, but found in the journal, are left out, so that no use
    counts twice. Lines are numbered from 0 within a company-year, journal first, by date and key. ``made_at`` (yyyyMMdd_HHmmss) is
    the time in the file names."""
    groups = account_codes.select("key_gr", "gr_name").dropDuplicates(["key_gr"])
    names = account_codes.groupBy(F.col("cd_acctit").alias("_closing")).agg(F.min("nm_acctit").alias("_cost_name"))
    slips = vat_slip_per_key(vat_slips).select(*SLIP_KEY, "dt_send", "no_ntsappr", "cd_notdedct")
    lines = classified(journal).join(slips, SLIP_KEY, "left")
    lines = join_small(lines, groups, "key_gr", "left").withColumn("_closing", F.concat(F.substring("cost_code", 1, 4), F.lit("0")))
    lines = join_small(lines, names, "_closing", "left").select(
        F.col("key_acctit").alias("line_key"), *SCOPE, F.lit(S.SOURCE_JOURNAL).alias("source"), "statement",
        F.coalesce("pl_class", "gr_name").alias("pl_class"), F.coalesce("sort_order", F.col("key_gr") + 10).cast("int").alias("sort_order"),
        F.coalesce("_cost_name", "nm_acctit").alias("account"), F.coalesce("cost_code", "cd_acctit").alias("account_code"),
        F.col("no_exter2").cast("double").alias("evidence_type"), F.col("nm_yuh").alias("slip_kind"), F.col("nm_trade").alias("trader"),
        F.col("cd_trade").alias("trader_code"), F.lpad(F.col("month").cast("string"), 2, "0").alias("month"), "net_amount",
        F.col("no_acct").cast("string").alias("slip_no"), F.col("da_date").alias("acct_date"), F.col("dt_insert").alias("input_ts"),
        F.col("dt_send").alias("send_date"), F.col("no_ntsappr").alias("nts_approval"), F.col("cd_notdedct").alias("nondeduct_code"),
        F.col("nm_remark").alias("remark"),
    )
    double = card_journal_match(card_slips, journal).where("result = 'double'").select("sq_sbook")
    cards = card_unreflected(card_slips).join(double, "sq_sbook", "left_anti").withColumnRenamed("sq_sbook", "line_key")
    cards = cards.withColumn("statement", F.lit(S.SOURCE_CARD_MISSING))

    rows = numbered(lines.unionByName(cards, allowMissingColumns=True), SCOPE, ["source", "acct_date", "line_key"], "row_no")
    year = F.coalesce(F.col("fiscal_year").cast("string"), F.lit("0000"))
    rows = rows.withColumn("row_no", F.col("row_no") - 1).withColumn("file_name", F.concat(F.lit("result_"), year, F.lit(f"_v01_{made_at}.json")))
    return rows.select("line_key", *[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
