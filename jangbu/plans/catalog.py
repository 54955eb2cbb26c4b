"""Runnable reports: each function takes (spark, tables_dir) and returns the report as a lazy DataFrame.

``tables_dir`` is the folder holding the input tables (``ledger_rows``, ``journal_lines``, ...). The
functions only wire readers to operators; all logic lives in ``jangbu.operators`` and ``jangbu.sources``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jangbu.functions.joins import materialized
from jangbu.operators import (
    anomaly, approx, books, card_booking, cards, charts, cube, evidence, journal, merged_ledger, open_items, patterns, peers, pivots, quality,
    trader_names, traders, vat, vat_filing,
)
from jangbu.plans import jobs
from jangbu.sources import ledger as ledger_files
from jangbu.sources import history, raw_exports
from jangbu.sources.ledger import current_ledger, read_ledger
from jangbu.sources.sinks import new_run_dir, write_and_reload
from jangbu.sources.tables import (
    ACCOUNT_CODES, CARD_SLIPS, COMPANIES, INCOME_ITEMS, JOURNAL_LINES, OPENING_BALANCES, VAT_SLIPS, read_table,
)
from jangbu.streaming import totals


def basic_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.basic_pivot(current_ledger(spark, tables_dir))


def trader_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.trader_pivot(current_ledger(spark, tables_dir))


def trader_evidence_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.trader_evidence_pivot(current_ledger(spark, tables_dir))


def monthly_wide_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.monthly_wide_sum(current_ledger(spark, tables_dir))


def monthly_long_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.monthly_long_sum(current_ledger(spark, tables_dir))


def monthly_wide_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.monthly_wide_count(current_ledger(spark, tables_dir))


def monthly_long_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.monthly_long_count(current_ledger(spark, tables_dir))


def account_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.account_monthly(current_ledger(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.monthly_trend(current_ledger(spark, tables_dir))


def trader_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traders.trader_top10(current_ledger(spark, tables_dir))


def trader_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traders.trader_months(current_ledger(spark, tables_dir))


def trader_hhi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traders.trader_hhi(current_ledger(spark, tables_dir))


def evidence_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.evidence_analysis(current_ledger(spark, tables_dir))


def evidence_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence.evidence_share(current_ledger(spark, tables_dir))


def card_status_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_status_matrix(current_ledger(spark, tables_dir))


def card_missing_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_missing_detail(current_ledger(spark, tables_dir))


def card_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_matrix(current_ledger(spark, tables_dir))


def nondeductible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.nondeductible(current_ledger(spark, tables_dir))


def weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.weekday_summary(current_ledger(spark, tables_dir))


def weekday_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.weekday_by_class(current_ledger(spark, tables_dir))


def amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.amount_summary(current_ledger(spark, tables_dir))


def amount_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.amount_by_class(current_ledger(spark, tables_dir))


def input_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.input_delay(current_ledger(spark, tables_dir))


def e_invoice_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.e_invoice_rate(current_ledger(spark, tables_dir))


def anomaly_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomaly_amount(current_ledger(spark, tables_dir))


def anomaly_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomaly_negative(current_ledger(spark, tables_dir))


def anomaly_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomaly_swing(current_ledger(spark, tables_dir))


def anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomalies(current_ledger(spark, tables_dir))


def anomaly_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomaly_frequency(current_ledger(spark, tables_dir))


def anomaly_stopped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.anomaly_stopped(current_ledger(spark, tables_dir))


def month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.month_change(current_ledger(spark, tables_dir))


def pl_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.pl_overview(current_ledger(spark, tables_dir))


def revenue_vs_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.revenue_vs_cost(current_ledger(spark, tables_dir))


def expense_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.expense_breakdown(current_ledger(spark, tables_dir))


def cost_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.cost_structure(current_ledger(spark, tables_dir))


def profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.profit_margin(current_ledger(spark, tables_dir))


def monthly_pl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_pl(current_ledger(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_revenue(current_ledger(spark, tables_dir))


def monthly_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_expense(current_ledger(spark, tables_dir))


def monthly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_count(current_ledger(spark, tables_dir))


def monthly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.monthly_avg(current_ledger(spark, tables_dir))


def top_traders_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_traders_expense(current_ledger(spark, tables_dir))


def top_traders_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_traders_revenue(current_ledger(spark, tables_dir))


def trader_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.trader_pareto(current_ledger(spark, tables_dir))


def traders_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.traders_per_account(current_ledger(spark, tables_dir))


def top5_trader_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top5_trader_months(current_ledger(spark, tables_dir))


def evidence_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.evidence_amount(current_ledger(spark, tables_dir))


def evidence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.evidence_count(current_ledger(spark, tables_dir))


def class_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.class_evidence(current_ledger(spark, tables_dir))


def month_evidence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.month_evidence_count(current_ledger(spark, tables_dir))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.payment_mix(current_ledger(spark, tables_dir))


def card_missing_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.card_missing_monthly(current_ledger(spark, tables_dir))


def card_missing_traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.card_missing_traders(current_ledger(spark, tables_dir))


def card_deduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.card_deduction(current_ledger(spark, tables_dir))


def amount_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.amount_boxplot(current_ledger(spark, tables_dir))


def large_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.large_transactions(current_ledger(spark, tables_dir))


def weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.weekend_split(current_ledger(spark, tables_dir))


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.weekday_counts(current_ledger(spark, tables_dir))


def amount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.amount_distribution(current_ledger(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.source_mix(current_ledger(spark, tables_dir))


def account_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.account_heatmap(current_ledger(spark, tables_dir))


def cumulative_pl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.cumulative_pl(current_ledger(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.dashboard_kpis(current_ledger(spark, tables_dir))


def trader_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomaly.trader_duplicates(current_ledger(spark, tables_dir))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def classify_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.classify_journal(_t(spark, tables_dir, JOURNAL_LINES))


def statement_monthly_pl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.statement_monthly_pl(_t(spark, tables_dir, JOURNAL_LINES))


def income_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.income_verification(_t(spark, tables_dir, JOURNAL_LINES), _t(spark, tables_dir, INCOME_ITEMS))


def inventory_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.inventory_check(_t(spark, tables_dir, JOURNAL_LINES), _t(spark, tables_dir, INCOME_ITEMS))


def slip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.slip_count(_t(spark, tables_dir, JOURNAL_LINES))


def account_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.account_movements(_t(spark, tables_dir, JOURNAL_LINES))


def company_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.company_type(_t(spark, tables_dir, JOURNAL_LINES))


def company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.company_profile(_t(spark, tables_dir, COMPANIES), _t(spark, tables_dir, JOURNAL_LINES))


def card_unreflected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.card_unreflected(_t(spark, tables_dir, CARD_SLIPS))


def vat_return_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vat.vat_return_summary(_t(spark, tables_dir, VAT_SLIPS))


def attach_vat_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.attach_vat_slips(_t(spark, tables_dir, JOURNAL_LINES), _t(spark, tables_dir, VAT_SLIPS))


def journal_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged slips, written to a new quarantine table and returned from it."""
    flagged = journal.journal_balance_check(_t(spark, tables_dir, JOURNAL_LINES))
    return write_and_reload(flagged, new_run_dir(spark, "quarantine/journal_balance"))


def trader_evidence_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journal.trader_evidence_months(_t(spark, tables_dir, JOURNAL_LINES), _t(spark, tables_dir, VAT_SLIPS))


def build_merged_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged ledger of the raw tables, as of the last journal line keyed in."""
    lines = _t(spark, tables_dir, JOURNAL_LINES)
    made_at = lines.agg(F.date_format(F.max("dt_insert"), "yyyyMMdd_HHmmss")).first()[0] or "00000000_000000"
    return merged_ledger.build_merged_ledger(
        lines, _t(spark, tables_dir, VAT_SLIPS), _t(spark, tables_dir, CARD_SLIPS), _t(spark, tables_dir, ACCOUNT_CODES), made_at
    )


def land_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the three raw exports as new tables under the session's storage and return what came in."""
    out, reports = new_run_dir(spark, "raw_exports"), []
    for kind in raw_exports.RAW_EXPORTS:
        rows = _t(spark, tables_dir, kind.table)
        raw_exports.land(rows, kind, out)
        reports.append(raw_exports.intake(rows, kind))
    return reduce(DataFrame.unionByName, reports)


def required_column_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts per company-year; the failing rows go to a new quarantine table with their rule names."""
    led = current_ledger(spark, tables_dir)
    quality.failing_rows(led).write.parquet(new_run_dir(spark, "quarantine/required_columns"))
    return quality.required_column_check(led)


def approx_distinct_traders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_traders(current_ledger(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(current_ledger(spark, tables_dir))


def latest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_files.latest_files(read_ledger(spark, tables_dir))


def ledger_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_files.version_changes(read_ledger(spark, tables_dir))


def load_current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_current_ledger(spark, tables_dir)


def ledger_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ledger_reports_job(spark, tables_dir)


def card_journal_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card uses with their journal lines; lines that no use took go to a new table ``unmatched_card_lines``."""
    slips, lines = _t(spark, tables_dir, CARD_SLIPS), _t(spark, tables_dir, JOURNAL_LINES)
    matches = materialized(card_booking.card_journal_match(slips, lines))
    card_booking.unmatched_lines(matches, lines, slips).write.parquet(new_run_dir(spark, "unmatched_card_lines"))
    return matches


def card_account_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_booking.card_account_suggestions(_t(spark, tables_dir, CARD_SLIPS))


def open_items_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open items by age; lines without a valid date go to a new quarantine table."""
    lines = _t(spark, tables_dir, JOURNAL_LINES)
    open_items.undated_lines(lines).write.parquet(new_run_dir(spark, "quarantine/open_items"))
    return open_items.open_items_aging(lines, _t(spark, tables_dir, OPENING_BALANCES))


def ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of all ledger lines with the time they were valid, from a new stored table that has all their columns."""
    out = new_run_dir(spark, "ledger_history")
    history.store_history(read_ledger(spark, tables_dir), out)
    return history.read_history(spark, out).select(*history.LINE_KEY, "valid_from", "valid_to", "account", "trader", "net_amount")


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance-sheet accounts with opening and closing balances; lines without a valid date go to a new quarantine table."""
    lines = _t(spark, tables_dir, JOURNAL_LINES)
    books.undated(lines).write.parquet(new_run_dir(spark, "quarantine/trial_balance"))
    return books.trial_balance(lines, _t(spark, tables_dir, OPENING_BALANCES), _t(spark, tables_dir, ACCOUNT_CODES))


def cash_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources and uses of cash per month; lines without a valid date go to a new quarantine table."""
    lines = _t(spark, tables_dir, JOURNAL_LINES)
    books.undated(lines).write.parquet(new_run_dir(spark, "quarantine/cash_flow"))
    return books.cash_flow(lines, _t(spark, tables_dir, ACCOUNT_CODES))


def year_end_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carried balances beside the recorded ones. Those of years without opening balances go to a new table ``opening_balances``, lines
    without a valid date to a new quarantine table."""
    lines = _t(spark, tables_dir, JOURNAL_LINES)
    books.undated(lines).write.parquet(new_run_dir(spark, "quarantine/year_end"))
    carried = materialized(books.year_end_carry_forward(lines, _t(spark, tables_dir, OPENING_BALANCES)))
    books.missing_openings(carried).write.parquet(new_run_dir(spark, "opening_balances"))
    return carried


def tax_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax invoices per counterparty and quarter; slips without a valid date go to a new quarantine table."""
    slips = _t(spark, tables_dir, VAT_SLIPS)
    vat_filing.undated_slips(slips).write.parquet(new_run_dir(spark, "quarantine/tax_invoices"))
    return vat_filing.tax_invoice_totals(slips)


def vat_journal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register and journal compared slip by slip; slips that aren't ok also go to a new table ``vat_differences``."""
    checked = materialized(vat_filing.vat_journal_check(_t(spark, tables_dir, VAT_SLIPS), _t(spark, tables_dir, JOURNAL_LINES)))
    checked.where("result <> 'ok'").write.parquet(new_run_dir(spark, "vat_differences"))
    return checked


def trader_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unified counterparties; the map from each spelling to its key and common name goes to a new table ``trader_map``."""
    led = current_ledger(spark, tables_dir)
    master = materialized(trader_names.trader_master(led))
    trader_names.trader_map(led, master).write.parquet(new_run_dir(spark, "trader_map"))
    return master


def peer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.peer_comparison(current_ledger(spark, tables_dir), _t(spark, tables_dir, COMPANIES))


def cube7(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.cube7(spark, tables_dir)


def refresh_ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.refresh_ledger_upsert(spark, tables_dir)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_summary(current_ledger(spark, tables_dir))


def run_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_meta(current_ledger(spark, tables_dir))


def summary_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.stored_summary_document(spark, tables_dir)


def card_uses_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.card_uses_stream_totals(spark, tables_dir)


def journal_stream_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.journal_stream_month_totals(spark, tables_dir)


# name -> (runner, DuckDB check SQL or None). Used by the test-suite and by the reports job.
CATALOG = {
    "basic_pivot": (basic_pivot, pivots.BASIC_PIVOT_SQL),
    "trader_pivot": (trader_pivot, pivots.TRADER_PIVOT_SQL),
    "trader_evidence_pivot": (trader_evidence_pivot, pivots.TRADER_EVIDENCE_PIVOT_SQL),
    "monthly_wide_sum": (monthly_wide_sum, None),
    "monthly_long_sum": (monthly_long_sum, pivots.MONTHLY_LONG_SUM_SQL),
    "monthly_wide_count": (monthly_wide_count, None),
    "monthly_long_count": (monthly_long_count, pivots.MONTHLY_LONG_COUNT_SQL),
    "account_monthly": (account_monthly, pivots.ACCOUNT_MONTHLY_SQL),
    "monthly_trend": (monthly_trend, pivots.MONTHLY_TREND_SQL),
    "trader_top10": (trader_top10, traders.TRADER_TOP10_SQL),
    "trader_months": (trader_months, traders.TRADER_MONTHS_SQL),
    "trader_hhi": (trader_hhi, traders.TRADER_HHI_SQL),
    "evidence_analysis": (evidence_analysis, evidence.EVIDENCE_ANALYSIS_SQL),
    "evidence_share": (evidence_share, evidence.EVIDENCE_SHARE_SQL),
    "card_status_matrix": (card_status_matrix, cards.CARD_STATUS_MATRIX_SQL),
    "card_missing_detail": (card_missing_detail, cards.CARD_MISSING_DETAIL_SQL),
    "card_matrix": (card_matrix, cards.CARD_MATRIX_SQL),
    "nondeductible": (nondeductible, cards.NONDEDUCTIBLE_SQL),
    "weekday_summary": (weekday_summary, patterns.WEEKDAY_SUMMARY_SQL),
    "weekday_by_class": (weekday_by_class, patterns.WEEKDAY_BY_CLASS_SQL),
    "amount_summary": (amount_summary, patterns.AMOUNT_SUMMARY_SQL),
    "amount_by_class": (amount_by_class, patterns.AMOUNT_BY_CLASS_SQL),
    "input_delay": (input_delay, patterns.INPUT_DELAY_SQL),
    "e_invoice_rate": (e_invoice_rate, patterns.E_INVOICE_RATE_SQL),
    "anomaly_amount": (anomaly_amount, anomaly.ANOMALY_AMOUNT_SQL),
    "anomaly_negative": (anomaly_negative, anomaly.ANOMALY_NEGATIVE_SQL),
    "anomaly_swing": (anomaly_swing, anomaly.ANOMALY_SWING_SQL),
    "anomalies": (anomalies, anomaly.ANOMALIES_SQL),
    "anomaly_frequency": (anomaly_frequency, anomaly.ANOMALY_FREQUENCY_SQL),
    "anomaly_stopped": (anomaly_stopped, None),
    "month_change": (month_change, None),
    "pl_overview": (pl_overview, charts.PL_OVERVIEW_SQL),
    "revenue_vs_cost": (revenue_vs_cost, charts.REVENUE_VS_COST_SQL),
    "expense_breakdown": (expense_breakdown, charts.EXPENSE_BREAKDOWN_SQL),
    "cost_structure": (cost_structure, charts.COST_STRUCTURE_SQL),
    "profit_margin": (profit_margin, charts.PROFIT_MARGIN_SQL),
    "monthly_pl": (monthly_pl, charts.MONTHLY_PL_SQL),
    "monthly_revenue": (monthly_revenue, charts.MONTHLY_REVENUE_SQL),
    "monthly_expense": (monthly_expense, charts.MONTHLY_EXPENSE_SQL),
    "monthly_count": (monthly_count, charts.MONTHLY_COUNT_SQL),
    "monthly_avg": (monthly_avg, charts.MONTHLY_AVG_SQL),
    "top_traders_expense": (top_traders_expense, charts.TOP_TRADERS_EXPENSE_SQL),
    "top_traders_revenue": (top_traders_revenue, charts.TOP_TRADERS_REVENUE_SQL),
    "trader_pareto": (trader_pareto, charts.TRADER_PARETO_SQL),
    "traders_per_account": (traders_per_account, charts.TRADERS_PER_ACCOUNT_SQL),
    "top5_trader_months": (top5_trader_months, charts.TOP5_TRADER_MONTHS_SQL),
    "evidence_amount": (evidence_amount, charts.EVIDENCE_AMOUNT_SQL),
    "evidence_count": (evidence_count, charts.EVIDENCE_COUNT_SQL),
    "class_evidence": (class_evidence, charts.CLASS_EVIDENCE_SQL),
    "month_evidence_count": (month_evidence_count, charts.MONTH_EVIDENCE_COUNT_SQL),
    "payment_mix": (payment_mix, charts.PAYMENT_MIX_SQL),
    "card_missing_monthly": (card_missing_monthly, charts.CARD_MISSING_MONTHLY_SQL),
    "card_missing_traders": (card_missing_traders, charts.CARD_MISSING_TRADERS_SQL),
    "card_deduction": (card_deduction, charts.CARD_DEDUCTION_SQL),
    "amount_boxplot": (amount_boxplot, charts.AMOUNT_BOXPLOT_SQL),
    "large_transactions": (large_transactions, charts.LARGE_TRANSACTIONS_SQL),
    "weekend_split": (weekend_split, charts.WEEKEND_SPLIT_SQL),
    "weekday_counts": (weekday_counts, charts.WEEKDAY_COUNTS_SQL),
    "amount_distribution": (amount_distribution, charts.AMOUNT_DISTRIBUTION_SQL),
    "source_mix": (source_mix, charts.SOURCE_MIX_SQL),
    "account_heatmap": (account_heatmap, charts.ACCOUNT_HEATMAP_SQL),
    "cumulative_pl": (cumulative_pl, charts.CUMULATIVE_PL_SQL),
    "dashboard_kpis": (dashboard_kpis, charts.DASHBOARD_KPIS_SQL),
    "classify_journal": (classify_journal, journal.CLASSIFY_JOURNAL_SQL),
    "statement_monthly_pl": (statement_monthly_pl, journal.STATEMENT_MONTHLY_PL_SQL),
    "income_verification": (income_verification, journal.INCOME_VERIFICATION_SQL),
    "inventory_check": (inventory_check, journal.INVENTORY_CHECK_SQL),
    "slip_count": (slip_count, journal.SLIP_COUNT_SQL),
    "account_movements": (account_movements, journal.ACCOUNT_MOVEMENTS_SQL),
    "company_type": (company_type, journal.COMPANY_TYPE_SQL),
    "company_profile": (company_profile, journal.COMPANY_PROFILE_SQL),
    "card_unreflected": (card_unreflected, journal.CARD_UNREFLECTED_SQL),
    "attach_vat_slips": (attach_vat_slips, journal.ATTACH_VAT_SLIPS_SQL),
    "vat_return_summary": (vat_return_summary, vat.VAT_RETURN_SUMMARY_SQL),
    "trader_duplicates": (trader_duplicates, anomaly.TRADER_DUPLICATES_SQL),
    "journal_balance_check": (journal_balance_check, journal.JOURNAL_BALANCE_CHECK_SQL),
    "trader_evidence_months": (trader_evidence_months, journal.TRADER_EVIDENCE_MONTHS_SQL),
    "build_merged_ledger": (build_merged_ledger, None),
    "required_column_check": (required_column_check, quality.REQUIRED_COLUMN_CHECK_SQL),
    "approx_distinct_traders": (approx_distinct_traders, None),
    "approx_amount_quantiles": (approx_amount_quantiles, None),
    "latest_files": (latest_files, ledger_files.LATEST_FILES_SQL),
    "ledger_version_changes": (ledger_version_changes, ledger_files.LEDGER_VERSION_CHANGES_SQL),
    "load_current_ledger": (load_current_ledger, ledger_files.LOAD_CURRENT_LEDGER_SQL),
    "ledger_reports_job": (ledger_reports_job, None),
    "land_raw_exports": (land_raw_exports, raw_exports.LAND_RAW_EXPORTS_SQL),
    "card_journal_match": (card_journal_match, card_booking.CARD_JOURNAL_MATCH_SQL),
    "card_account_suggestions": (card_account_suggestions, card_booking.CARD_ACCOUNT_SUGGESTIONS_SQL),
    "open_items_aging": (open_items_aging, open_items.OPEN_ITEMS_AGING_SQL),
    "ledger_history": (ledger_history, history.LEDGER_HISTORY_SQL),
    "trial_balance": (trial_balance, books.TRIAL_BALANCE_SQL),
    "cash_flow": (cash_flow, books.CASH_FLOW_SQL),
    "year_end_carry_forward": (year_end_carry_forward, books.YEAR_END_CARRY_FORWARD_SQL),
    "tax_invoice_totals": (tax_invoice_totals, vat_filing.TAX_INVOICE_TOTALS_SQL),
    "vat_journal_check": (vat_journal_check, vat_filing.VAT_JOURNAL_CHECK_SQL),
    "trader_master": (trader_master, trader_names.TRADER_MASTER_SQL),
    "peer_comparison": (peer_comparison, peers.PEER_COMPARISON_SQL),
    "cube7": (cube7, cube.CUBE7_SQL),
    "refresh_ledger_upsert": (refresh_ledger_upsert, ledger_files.REFRESH_LEDGER_UPSERT_SQL),
    "run_summary": (run_summary, ledger_files.RUN_SUMMARY_SQL),
    "run_meta": (run_meta, ledger_files.RUN_META_SQL),
    "summary_document": (summary_document, None),
    "card_uses_stream_totals": (card_uses_stream_totals, totals.CARD_USES_STREAM_TOTALS_SQL),
    "journal_stream_month_totals": (journal_stream_month_totals, totals.JOURNAL_STREAM_MONTH_TOTALS_SQL),
}
