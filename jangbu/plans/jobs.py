"""Batch jobs over the merged ledger: load the base table, build every report for all company-years,
refresh company-years when newer export files arrive, and the run records (meta, summary, JSON document).

Storage layout under a job folder ``out``:

- ``out/base``: current ledger lines with derived columns, Parquet partitioned by company, fiscal_year.
- ``out/cube``: shared aggregate of the base table, from which most reports are built.
- ``out/reports/<name>``: one table per report, with the source file, in at most 64 folders of company-years.
- ``out/_finished``: append-only record of the reports that are complete, each with its file and the file's size.

There are dozens of reports, most with a few rows for each company-year. With a folder for each, nearly all the time would
go into opening files, so company-years share folders. A rebuild replaces whole folders: the other company-years in them
are built again from the base table. So a stop in the middle of a write loses nothing: the company-years that were being
rebuilt aren't recorded yet, and the next run writes their folders again. Where a newer file leaves a report empty, the
old rows go too.

All reads state their columns: else a company named ``00123`` would come back as the number 123, and a report
without any row could not be read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jangbu.functions.derive import with_ledger_columns
from jangbu.functions.joins import fits_broadcast, join_checked, materialized
from jangbu.operators import anomaly, cards, charts, cube, evidence, patterns, pivots, traders
from jangbu.sources.ledger import FILE_KEY, LEDGER_SCHEMA, SCOPE, current_rows, file_sizes, latest_files, read_ledger
from jangbu.sources.sinks import clustered, input_state_dir, new_run_dir

# Columns of the base table as reports read it.
BASE_COLUMNS = [
    "company", "fiscal_year", "file_name", "row_no", "source", "pl_class", "sort_order", "account", "account_code",
    "evidence_type", "trader", "month", "net_amount", "slip_no", "acct_date", "source_type", "acct_dt", "weekday",
    "weekday_name", "trader_filled", "evidence_name",
]

# Reports built by the reports job: name -> operator over the current ledger.
LEDGER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "basic_pivot": pivots.basic_pivot,
    "trader_pivot": pivots.trader_pivot,
    "trader_evidence_pivot": pivots.trader_evidence_pivot,
    "monthly_wide_sum": pivots.monthly_wide_sum,
    "monthly_long_sum": pivots.monthly_long_sum,
    "monthly_wide_count": pivots.monthly_wide_count,
    "monthly_long_count": pivots.monthly_long_count,
    "trader_top10": traders.trader_top10,
    "evidence_analysis": evidence.evidence_analysis,
    "monthly_trend": pivots.monthly_trend,
    "card_status_matrix": cards.card_status_matrix,
    "card_missing_detail": cards.card_missing_detail,
    "weekday_summary": patterns.weekday_summary,
    "weekday_by_class": patterns.weekday_by_class,
    "amount_summary": patterns.amount_summary,
    "amount_by_class": patterns.amount_by_class,
    "account_monthly": pivots.account_monthly,
    "anomaly_amount": anomaly.anomaly_amount,
    "anomaly_negative": anomaly.anomaly_negative,
    "anomaly_swing": anomaly.anomaly_swing,
    "anomalies": anomaly.anomalies,
    "pl_overview": charts.pl_overview,
    "revenue_vs_cost": charts.revenue_vs_cost,
    "expense_breakdown": charts.expense_breakdown,
    "cost_structure": charts.cost_structure,
    "profit_margin": charts.profit_margin,
    "monthly_pl": charts.monthly_pl,
    "monthly_revenue": charts.monthly_revenue,
    "monthly_expense": charts.monthly_expense,
    "monthly_count": charts.monthly_count,
    "monthly_avg": charts.monthly_avg,
    "top_traders_expense": charts.top_traders_expense,
    "top_traders_revenue": charts.top_traders_revenue,
    "trader_pareto": charts.trader_pareto,
    "traders_per_account": charts.traders_per_account,
    "top5_trader_months": charts.top5_trader_months,
    "evidence_amount": charts.evidence_amount,
    "evidence_count": charts.evidence_count,
    "class_evidence": charts.class_evidence,
    "month_evidence_count": charts.month_evidence_count,
    "payment_mix": charts.payment_mix,
    "card_missing_monthly": charts.card_missing_monthly,
    "card_missing_traders": charts.card_missing_traders,
    "card_deduction": charts.card_deduction,
    "amount_boxplot": charts.amount_boxplot,
    "large_transactions": charts.large_transactions,
    "weekend_split": charts.weekend_split,
    "weekday_counts": charts.weekday_counts,
    "amount_distribution": charts.amount_distribution,
    "source_mix": charts.source_mix,
    "account_heatmap": charts.account_heatmap,
    "cumulative_pl": charts.cumulative_pl,
    "dashboard_kpis": charts.dashboard_kpis,
}

# Reports that need the ledger's lines; all others add up and are built from the shared aggregate.
LINE_REPORTS = {
    "card_status_matrix", "card_missing_detail", "weekday_summary", "weekday_by_class", "amount_summary", "amount_by_class",
    "anomaly_amount", "anomaly_negative", "anomalies", "card_deduction", "amount_boxplot", "large_transactions",
    "weekend_split", "weekday_counts", "amount_distribution",
}

FILE_SIZE = ["file_lines", "file_amount"]
FILE_RECORD = [*FILE_KEY, *FILE_SIZE]
FINISHED_SCHEMA = "company string, fiscal_year int, file_name string, file_lines long, file_amount long, report string"

# Sections of the per company-year summary document.
SUMMARY_SECTIONS = [
    "basic_pivot", "trader_pivot", "trader_evidence_pivot", "monthly_trend", "account_monthly", "trader_top10",
    "evidence_analysis", "weekday_summary", "amount_summary", "card_missing_detail", "anomalies",
]


def _replace_folders(rows: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``rows`` to a table partitioned by ``columns``, replacing just the partitions they have."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _replace_company_years(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a table partitioned by company and fiscal year, replacing just the partitions they have."""
    _replace_folders(clustered(rows, SCOPE), path, SCOPE)


# --- base table ------------------------------------------------------------------------------------


def current_base(ledger: DataFrame) -> DataFrame:
    """Current rows of ``ledger`` (all columns) with the derived report columns."""
    return with_ledger_columns(current_rows(ledger))


def write_base(current: DataFrame, base_path: str) -> None:
    """Write current ledger rows to the base table, replacing only the company-year partitions present."""
    _replace_company_years(current, base_path)


def load_current_ledger_into(spark: SparkSession, tables_dir: str, base_path: str) -> tuple[DataFrame, int]:
    """Read the export with its fixed schema, reject rows without company, file_name or row_no (written to
    ``base_path + '_rejected'`` and counted, the count going to ``base_path + '_rejected_count'``), keep the newest file per company-year and write the base
    table. Returns the base table as stored and the number of rejected rows."""
    ledger = read_ledger(spark, tables_dir)
    key_missing = F.col("company").isNull() | F.col("file_name").isNull() | F.col("row_no").isNull()
    rejected = ledger.where(key_missing)
    rejected.write.mode("errorifexists").parquet(base_path + "_rejected")
    count = spark.read.parquet(base_path + "_rejected").agg(F.count(F.lit(1)).alias("rejected"))
    count.write.parquet(base_path + "_rejected_count")
    n_rejected = spark.read.parquet(base_path + "_rejected_count").first().rejected
    write_base(current_base(ledger.where(~key_missing)), base_path)
    return read_base(spark, base_path), n_rejected


def _base_schema(spark: SparkSession) -> T.StructType:
    return with_ledger_columns(spark.createDataFrame([], LEDGER_SCHEMA)).schema


def read_base(spark: SparkSession, base_path: str) -> DataFrame:
    """The stored base table: all ledger columns plus the derived report columns."""
    return spark.read.schema(_base_schema(spark)).parquet(base_path)


def load_current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the merged ledger export into a new base table under the session's storage and return it."""
    base, _ = load_current_ledger_into(spark, tables_dir, new_run_dir(spark, "base_ledger"))
    return base.select(*BASE_COLUMNS)


# --- shared aggregate ------------------------------------------------------------------------------


def write_cube(lines: DataFrame, files: DataFrame, fits: bool, path: str) -> None:
    """Store the shared aggregate of the current ``lines`` of the company-years in ``files`` (with their sizes)."""
    _replace_company_years(join_checked(cube.ledger_cube(lines), files, SCOPE, "inner", fits), path)


def read_cube(spark: SparkSession, path: str, *numbers: str) -> DataFrame:
    """The stored aggregate, in the form that report operators take, with the further columns ``numbers``."""
    schema = cube.ledger_cube(spark.createDataFrame([], _base_schema(spark))).schema.add("file_name", "string")
    for name in numbers:
        schema = schema.add(name, "long")
    return cube.as_ledger_lines(spark.read.schema(schema).parquet(path))


def newest_sizes(ledger: DataFrame) -> DataFrame:
    """The newest file of each company-year with its lines and total amount."""
    newest = latest_files(ledger).select(*FILE_KEY)
    return file_sizes(ledger).join(newest, FILE_KEY, "left_semi").select(*FILE_RECORD)


def refresh_cube(spark: SparkSession, ledger: DataFrame, path: str) -> DataFrame:
    """Bring the aggregate stored at ``path`` up to date with ``ledger`` and return its rows of the ledger's company-years.

    Only company-years whose newest file (by name, lines and total) isn't the stored one are aggregated and replaced."""
    newest = newest_sizes(ledger).checkpoint()
    fits = fits_broadcast(newest)
    stored = _if_written(lambda: read_cube(spark, path, *FILE_SIZE).select(*FILE_RECORD).distinct())
    newer = newest if stored is None else newest.join(stored, FILE_RECORD, "left_anti").checkpoint()
    if stored is None or not newer.isEmpty():
        write_cube(with_ledger_columns(join_checked(ledger, newer, FILE_KEY, "left_semi", fits)), newer, fits, path)
    return join_checked(read_cube(spark, path, *FILE_SIZE), newest, FILE_RECORD, "left_semi", fits)


def cube7(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-dimensional aggregate of the ledger in ``tables_dir``, kept in that input's folder under the storage root."""
    return cube.cube7(refresh_cube(spark, read_ledger(spark, tables_dir), input_state_dir(spark, "ledger_cube", tables_dir)))


# --- reports job -----------------------------------------------------------------------------------


def _finished_path(out: str) -> str:
    return f"{out}/_finished"


def _if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None where its table was never written."""
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import AnalysisException

    try:
        return read()
    except (AnalysisException, Py4JJavaError):
        return None


def _read_finished(spark: SparkSession, out: str) -> DataFrame | None:
    """Records of finished work: a file with its size, and the report that was built from it."""
    return _if_written(lambda: spark.read.schema(FINISHED_SCHEMA).parquet(_finished_path(out)).distinct())


def newest_finished(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest finished file per company-year (by the stamp in its name, then version)."""
    from jangbu.sources.ledger import file_stamp, file_version

    finished = _read_finished(spark, out)
    if finished is None:
        return None
    w = Window.partitionBy(*SCOPE).orderBy(
        file_stamp().desc(), F.coalesce(file_version(), F.lit(-1)).desc(), F.col("file_name").desc()
    )
    files = finished.select(*FILE_KEY).distinct()
    return files.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(*FILE_KEY)


def _read_report(spark: SparkSession, out: str, name: str) -> DataFrame:
    empty = spark.createDataFrame([], _base_schema(spark))
    schema = LEDGER_REPORTS[name](empty).schema.add("file_name", "string").add("build", "string").add(FOLDER, "integer")
    return spark.read.schema(schema).parquet(f"{out}/reports/{name}")


def current_report_rows(spark: SparkSession, out: str, name: str, newest: DataFrame | None = None, fits: bool | None = None) -> DataFrame:
    """Rows of report ``name`` for the file recorded as finished for each company-year.

    ``newest`` (from ``newest_finished``) and its checked size ``fits`` can be passed in when several
    reports are read at once."""
    table = _read_report(spark, out, name).drop("build", FOLDER)
    if newest is None:
        newest = newest_finished(spark, out)
    if newest is None:
        return table.limit(0)
    if fits is None:
        fits = fits_broadcast(newest)
    return join_checked(table, newest, FILE_KEY, "left_semi", fits)


# Report tables written at the same time. Each report is its own Spark job; running several at once keeps
# the executors busy while the driver plans the next one, since most reports are small aggregates.
PARALLEL_REPORT_WRITES = 8

# Company-years share this many folders in each report. Stored tables are laid out by it, so it can't change later.
FOLDERS = 64
FOLDER = "folder"
# Named anew when the layout of the stored tables changes, so that tables of another layout are left alone.
REPORTS_STATE = "reports_by_folder"

# Folders of a report that one task writes, and ledger lines from which on a folder gets several tasks. Opening a file takes
# longer than writing the few rows of most reports, so the rows are dealt out by folders and not by size.
FOLDERS_PER_TASK = 2
LINES_PER_TASK = 5_000_000


def folder() -> Column:
    """The folder in which the reports of a company-year are stored."""
    return F.pmod(F.xxhash64(*SCOPE), F.lit(FOLDERS)).cast("int")


def build_reports(
    spark: SparkSession,
    base: DataFrame,
    out: str,
    reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    parallel: int = PARALLEL_REPORT_WRITES,
    changed: DataFrame | None = None,
) -> None:
    """Build every report over the stored ``base`` table and write each into ``out/reports/<name>``. With ``changed``
    (company, fiscal_year), only the folders that hold these company-years are built and replaced.

    The base is aggregated once into ``out/cube``; the reports that only add up read that, and just the others read the
    base. The (company, fiscal_year, file_name) list is written once to the checkpoint folder and its size checked
    once; every report joins it to learn the file its company-year was built from. Up to ``parallel``
    report jobs run at the same time."""
    reports = reports or LEDGER_REPORTS
    if changed is not None:
        # At most FOLDERS numbers. The condition needs partition columns only, so no file of other folders is read.
        base = base.where(folder().isin([r[0] for r in changed.select(folder()).distinct().collect()]))
    parts = F.ceil(F.sum("file_lines").over(Window.partitionBy(folder())) / LINES_PER_TASK)
    files = materialized(file_sizes(base).withColumn("_parts", parts))
    fits = fits_broadcast(files)
    folders = {r[0]: r[1] for r in files.groupBy(folder()).agg(F.max("_parts")).collect()}
    tasks = -(-sum(folders.values()) // FOLDERS_PER_TASK) or 1
    build = uuid.uuid4().hex

    def write(rows: DataFrame, path: str) -> None:
        part = F.pmod(F.xxhash64(*rows.columns), F.col("_parts"))
        rows = join_checked(rows, files.select(*FILE_KEY, "_parts"), SCOPE, "inner", fits).withColumn(FOLDER, folder())
        _replace_folders(rows.repartition(tasks, FOLDER, part).drop("_parts").withColumn("build", F.lit(build)), path, [FOLDER])

    write(cube.ledger_cube(base), f"{out}/cube")
    sums = read_cube(spark, f"{out}/cube", FOLDER).where(F.col(FOLDER).isin(list(folders))).drop(FOLDER)

    def write_report(name: str, op: Callable[[DataFrame], DataFrame]) -> None:
        path = f"{out}/reports/{name}"
        known = _if_written(lambda: spark.read.parquet(path)) is not None
        write(op(base if name in LINE_REPORTS else sums), path)
        if known:
            _empty_folders(_read_report(spark, out, name).where(F.col(FOLDER).isin(list(folders))), build)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        pending = [pool.submit(write_report, name, op) for name, op in reports.items()]
        for job in pending:
            job.result()


def _empty_folders(table: DataFrame, build: str) -> None:
    """Overwrite the folders of ``table`` that still hold rows of an earlier build with no rows.

    A write replaces only folders that it has rows for."""
    path = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), "^(.*)/[^/]*$", 1)
    old = table.where(~F.col("build").eqNullSafe(F.lit(build))).select(path.alias("path")).distinct()
    nothing = table.drop(FOLDER).limit(0)
    for row in old.collect():
        nothing.write.mode("overwrite").parquet(row.path)


def ledger_reports_job_into(
    spark: SparkSession, tables_dir: str, out: str, reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None
) -> DataFrame:
    """Build all reports for every company-year whose newest file is not recorded as finished in ``out``,
    record them, and return (company, fiscal_year, report, rows) over the finished reports.

    A record names the report, the file and the file's size. A stop at any point leaves unfinished company-years
    unrecorded, and the next run rebuilds those; a report added later is built for the finished ones; changed data
    under an old file name counts as a new file.
    """
    reports = reports or LEDGER_REPORTS
    ledger = read_ledger(spark, tables_dir)
    newest = newest_sizes(ledger).checkpoint()
    fits = fits_broadcast(newest)

    def missing() -> DataFrame:
        due = newest.withColumn("report", F.explode(F.array(*map(F.lit, reports))))
        finished = _read_finished(spark, out)
        return due if finished is None else due.join(finished, [*FILE_RECORD, "report"], "left_anti")

    def build(files: DataFrame, names: list[str]) -> None:
        build_reports(spark, read_base(spark, f"{out}/base"), out, {name: reports[name] for name in names}, changed=files)
        files.withColumn("report", F.explode(F.array(*map(F.lit, names)))).write.mode("append").parquet(_finished_path(out))

    # Files without any finished report are new: their lines go to the base table first.
    todo = missing().groupBy(*FILE_RECORD).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    new = todo.where(F.col("n") == len(reports)).drop("n")
    if not new.isEmpty():
        write_base(with_ledger_columns(join_checked(ledger, new, FILE_KEY, "left_semi", fits)), f"{out}/base")
        build(new, list(reports))
    if not todo.where(F.col("n") < len(reports)).isEmpty():
        rest = missing().checkpoint()
        build(rest.select(*FILE_RECORD).distinct(), [r.report for r in rest.select("report").distinct().collect()])
    return report_counts(spark, out, list(reports))


def report_counts(spark: SparkSession, out: str, names: list[str] | None = None) -> DataFrame:
    """(company, fiscal_year, report, rows) for every finished company-year and report with rows.

    The key columns of all report tables (no other column is read) are unioned and
    counted in one aggregate, so the count is one shuffle however many reports there are."""
    newest = newest_finished(spark, out)

    def keys_of(name: str) -> DataFrame:
        keys = spark.read.schema("company string, fiscal_year int, file_name string").parquet(f"{out}/reports/{name}")
        return keys.select(*FILE_KEY, F.lit(name).alias("report"))

    # Opening a table lists its partition folders on the driver; the listings are independent, so they run
    # side by side rather than one after another.
    with ThreadPoolExecutor(max_workers=PARALLEL_REPORT_WRITES) as pool:
        parts = list(pool.map(keys_of, names or LEDGER_REPORTS))
    keys = parts[0]
    for part in parts[1:]:
        keys = keys.unionByName(part)
    if newest is None:
        keys = keys.limit(0)
    else:
        newest = materialized(newest)
        keys = join_checked(keys, newest, FILE_KEY, "left_semi", fits_broadcast(newest))
    return keys.groupBy(*SCOPE, "report").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(*SCOPE, "report", "rows")


def ledger_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports job over ``tables_dir`` with its state in a folder of that input under the session's
    storage root, so a rerun over the same tables resumes and other inputs keep their own state."""
    return ledger_reports_job_into(spark, tables_dir, input_state_dir(spark, REPORTS_STATE, tables_dir))


# --- refresh when newer files arrive ----------------------------------------------------------------


def _stored_path(state: str) -> str:
    return f"{state}/_stored"


def stored_files(spark: SparkSession, state: str) -> DataFrame | None:
    """The file stored per company-year (newest by name stamp among the records)."""
    rec = _if_written(lambda: spark.read.parquet(_stored_path(state)))
    if rec is None:
        return None
    w = Window.partitionBy(*SCOPE).orderBy(F.col("stamp").desc(), F.col("version").desc(), F.col("file_name").desc())
    return rec.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def refresh_ledger(spark: SparkSession, batch: DataFrame, state: str, rebuild_reports: bool = True) -> DataFrame:
    """Apply a batch of ledger lines (whole export files) to the stored base table under ``state``.

    Company-years whose newest file in the batch is newer (by name stamp, then version) than the stored one
    get their base partitions replaced and their reports rebuilt; older or repeated files change nothing.
    Returns (company, fiscal_year, file_name, lines) of the stored files.
    """
    from jangbu.sources.ledger import export_files

    batch = batch.where("company is not null and file_name is not null and row_no is not null")
    files = export_files(batch)
    w = Window.partitionBy(*SCOPE).orderBy(F.col("stamp").desc(), F.coalesce(F.col("version"), F.lit(-1)).desc(), F.col("file_name").desc())
    incoming = files.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        *FILE_KEY, "stamp", F.coalesce(F.col("version"), F.lit(-1)).alias("version"), "lines"
    )
    stored = stored_files(spark, state)
    if stored is not None:
        s = stored.select(*SCOPE, F.struct("stamp", "version", "file_name").alias("_old"))
        incoming = incoming.join(s, SCOPE, "left").where(
            F.col("_old").isNull() | (F.struct("stamp", "version", "file_name") > F.col("_old"))
        ).drop("_old")
    newer = incoming.checkpoint()
    if newer.limit(1).count() > 0:
        fits = fits_broadcast(newer)
        rows = join_checked(batch, newer.select(*FILE_KEY), FILE_KEY, "left_semi", fits)
        write_base(with_ledger_columns(rows), f"{state}/base")
        if rebuild_reports:
            base = read_base(spark, f"{state}/base")
            build_reports(spark, base, state, changed=newer)
            built = file_sizes(join_checked(base, newer.select(*FILE_KEY), FILE_KEY, "left_semi", fits)).withColumn("report", F.explode(F.array(*map(F.lit, LEDGER_REPORTS))))
            built.write.mode("append").parquet(_finished_path(state))
        newer.write.mode("append").parquet(_stored_path(state))
    return stored_files(spark, state).select(*FILE_KEY, F.col("lines").cast("bigint"))


def refresh_ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed the export files in two batches (each company-year's newest file first, then all older files)
    into a new state folder; the stored files end as the newest per company-year."""
    from jangbu.sources.ledger import ranked_files

    ledger = read_ledger(spark, tables_dir)
    ranks = materialized(ranked_files(ledger).select(*FILE_KEY, "file_rank"))
    fits = fits_broadcast(ranks)
    state = new_run_dir(spark, "ledger_state")
    first = join_checked(ledger, ranks.where(F.col("file_rank") == 1).select(*FILE_KEY), FILE_KEY, "left_semi", fits)
    rest = join_checked(ledger, ranks.where(F.col("file_rank") > 1).select(*FILE_KEY), FILE_KEY, "left_semi", fits)
    refresh_ledger(spark, first, state)
    return refresh_ledger(spark, rest, state)


# --- run records -----------------------------------------------------------------------------------


def run_summary(led: DataFrame) -> DataFrame:
    """Per company-year and P&L class: rows and month range of the pair, class total and class rows."""
    per_class = led.groupBy(*SCOPE, "pl_class").agg(
        F.count(F.lit(1)).cast("bigint").alias("class_rows"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("bigint").alias("class_total"),
        F.min("month").alias("_min"),
        F.max("month").alias("_max"),
    )
    w = Window.partitionBy(*SCOPE)
    return per_class.select(
        *SCOPE, "pl_class",
        F.sum("class_rows").over(w).cast("bigint").alias("rows"),
        F.min("_min").over(w).alias("min_month"),
        F.max("_max").over(w).alias("max_month"),
        "class_total", "class_rows",
    )


def run_meta(led: DataFrame) -> DataFrame:
    """One record per company-year: period text, rows, the source file and the time the record was made."""
    return led.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("file_name").alias("source_file")
    ).select(
        *SCOPE,
        F.concat(F.col("fiscal_year").cast("string"), F.lit("년")).alias("period"),
        "rows",
        "source_file",
        F.current_timestamp().alias("created_at"),
    )


def summary_document(led: DataFrame, records_per_part: int = 1000, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """The summary document of each company-year as JSON parts: one 'meta' part and the eleven report
    sections, each split into parts of about ``records_per_part`` records.

    Columns: company, fiscal_year, section, part, json. Records go to parts by a hash of the record, so no
    part (and no task) has to hold a whole large section; concatenating a section's parts gives its list.
    Sections are taken from ``stored`` reports, or computed from ``led`` once where there are none.
    """
    meta = run_meta(led).select(
        *SCOPE,
        F.lit("meta").alias("section"),
        F.lit(0).alias("part"),
        F.to_json(F.struct(F.col("company").alias("company"), "period", "rows", "source_file", "created_at")).alias("json"),
    )
    docs = [meta]
    # Every section's size table has one row per company-year, so one check of the company-year count
    # bounds them all.
    fits = fits_broadcast(led.select(*SCOPE).distinct())
    for name in SUMMARY_SECTIONS:
        rep = stored[name] if stored else materialized(LEDGER_REPORTS[name](led))
        fields = [c for c in rep.columns if c not in SCOPE]
        sizes = rep.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("_n"))
        parts = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(records_per_part)).cast("int"))
        rec = join_checked(rep, sizes, SCOPE, "inner", fits).withColumn("part", F.pmod(F.xxhash64(*fields), parts).cast("int"))
        docs.append(
            rec.groupBy(*SCOPE, "part")
            .agg(F.to_json(F.collect_list(F.struct(*fields))).alias("json"))
            .select(*SCOPE, F.lit(name).alias("section"), "part", "json")
        )
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out


def stored_summary_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary documents of the ledger in ``tables_dir``, from the tables of the reports job. What that job has finished is
    read; only missing sections are built, and the job finds them finished later."""
    out = input_state_dir(spark, REPORTS_STATE, tables_dir)
    ledger_reports_job_into(spark, tables_dir, out, {name: LEDGER_REPORTS[name] for name in SUMMARY_SECTIONS})
    newest = materialized(newest_finished(spark, out))
    fits = fits_broadcast(newest)
    sections = {name: current_report_rows(spark, out, name, newest, fits).drop("file_name") for name in SUMMARY_SECTIONS}
    return summary_document(join_checked(read_base(spark, f"{out}/base"), newest, FILE_KEY, "left_semi", fits), stored=sections)
