"""Round trips of the batch jobs: rerun and resume of the reports job, the summary document reassembled
from its parts, and refresh independent of batch order and repetition."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jangbu.plans import jobs
from jangbu.sources.ledger import FILE_KEY, SCOPE, current_ledger, latest_files, ranked_files, read_ledger
from jangbu.sources.sinks import input_state_dir


def _expected_counts(spark, tables) -> Counter:
    led = current_ledger(spark, tables)
    want = Counter()
    for name, op in jobs.LEDGER_REPORTS.items():
        for r in op(led).groupBy(*SCOPE).count().collect():
            want[(r["company"], r["fiscal_year"], name)] = r["count"]
    return want


def _counts(df) -> Counter:
    return Counter({(r["company"], r["fiscal_year"], r["report"]): r["rows"] for r in df.collect()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_job_rerun_and_resume(spark, data_root, scratch_dir, folder):
    tables = os.path.join(data_root, folder)
    want = _expected_counts(spark, tables)

    out = os.path.join(scratch_dir, "job")
    assert _counts(jobs.ledger_reports_job_into(spark, tables, out)) == want
    # A second run finds everything finished and reports the same rows.
    assert _counts(jobs.ledger_reports_job_into(spark, tables, out)) == want

    # A run stopped after writing the base and a few reports, before recording them as finished: the next
    # run rebuilds those company-years and nothing is duplicated.
    stopped = os.path.join(scratch_dir, "stopped")
    ledger = read_ledger(spark, tables)
    jobs.write_base(jobs.current_base(ledger), f"{stopped}/base")
    some = dict(list(jobs.LEDGER_REPORTS.items())[:5])
    jobs.build_reports(spark, jobs.read_base(spark, f"{stopped}/base"), stopped, some)
    assert _counts(jobs.ledger_reports_job_into(spark, tables, stopped)) == want


def test_reports_job_keeps_state_per_input(spark, data_root):
    # Two inputs whose company and file names overlap: each run reports its own input's rows, not the
    # records the other input left in the session's storage.
    first = os.path.join(data_root, "sf0.001")
    second = os.path.join(data_root, "odd")
    assert input_state_dir(spark, "reports_job", first) != input_state_dir(spark, "reports_job", second)
    jobs.ledger_reports_job(spark, first).count()
    assert _counts(jobs.ledger_reports_job(spark, second)) == _expected_counts(spark, second)
    assert _counts(jobs.ledger_reports_job(spark, first)) == _expected_counts(spark, first)


def test_summary_document_parts_reassemble_reports(spark, data_root):
    tables = os.path.join(data_root, "odd")
    led = current_ledger(spark, tables)
    doc = jobs.summary_document(led, records_per_part=3)
    parts = doc.collect()
    got: dict = {}
    for r in parts:
        if r["section"] == "meta":
            continue
        got.setdefault((r["company"], r["fiscal_year"], r["section"]), []).extend(json.loads(r["json"]))
    for name in jobs.SUMMARY_SECTIONS:
        rep = jobs.LEDGER_REPORTS[name](led)
        fields = [c for c in rep.columns if c not in SCOPE]
        rows = rep.select(*SCOPE, F.to_json(F.struct(*fields)).alias("j")).collect()
        want: dict = {}
        for r in rows:
            want.setdefault((r["company"], r["fiscal_year"], name), []).append(json.loads(r["j"]))
        for key, records in want.items():
            canon = sorted(json.dumps(x, sort_keys=True, ensure_ascii=False) for x in records)
            assert sorted(json.dumps(x, sort_keys=True, ensure_ascii=False) for x in got.get(key, [])) == canon, key
        assert not [k for k in got if k[2] == name and k not in want]
    # One meta part per company-year, with its row count.
    meta = {(r["company"], r["fiscal_year"]): json.loads(r["json"]) for r in parts if r["section"] == "meta"}
    pairs = {(r["company"], r["fiscal_year"]): r["count"] for r in led.groupBy(*SCOPE).count().collect()}
    assert {k: v["rows"] for k, v in meta.items()} == pairs


def test_refresh_independent_of_batch_order_and_repeats(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    ledger = read_ledger(spark, tables)
    ranks = ranked_files(ledger).select(*FILE_KEY, "file_rank")
    newest = ledger.join(ranks.where("file_rank = 1").drop("file_rank"), FILE_KEY, "left_semi")
    older = ledger.join(ranks.where("file_rank > 1").drop("file_rank"), FILE_KEY, "left_semi")
    want = {(r["company"], r["fiscal_year"]): (r["file_name"], r["lines"]) for r in latest_files(ledger).collect()}

    def stored(df):
        return {(r["company"], r["fiscal_year"]): (r["file_name"], r["lines"]) for r in df.collect()}

    for i, order in enumerate([(older, newest), (newest, older, newest), (older, older, newest, older)]):
        state = os.path.join(scratch_dir, f"state{i}")
        for batch in order:
            result = jobs.refresh_ledger(spark, batch, state, rebuild_reports=False)
        assert stored(result) == want
        base = jobs.read_base(spark, f"{state}/base")
        assert base.count() == sum(lines for _, lines in want.values())
        assert base.join(latest_files(ledger).select(*FILE_KEY), FILE_KEY, "left_anti").count() == 0
