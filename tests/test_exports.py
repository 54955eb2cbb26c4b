"""Export files round trip: ledger lines written as JSON envelopes (one file per company and export, Korean
headers, some numbers written as text) read back equal to the lines they came from."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

from jangbu.sources.exports import EXPORT_HEADERS, land_exports, read_exports
from jangbu.sources.ledger import LEDGER_SCHEMA, latest_files

COLUMNS = LEDGER_SCHEMA.fieldNames()


def _json_value(column, value, as_text):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if column == "input_ts":
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if as_text and column in ("slip_no", "sort_order", "account_code", "net_amount"):
        return str(value)
    return value


def _write_exports(rows: list[dict], root: str) -> None:
    files: dict = {}
    for r in rows:
        files.setdefault((r["company"], r["file_name"]), []).append(r)
    for i, ((company, file_name), lines) in enumerate(sorted(files.items())):
        lines.sort(key=lambda r: r["row_no"])
        assert [r["row_no"] for r in lines] == list(range(len(lines)))
        data = [{h: _json_value(c, r[c], as_text=i % 2 == 1) for h, c in EXPORT_HEADERS} for r in lines]
        os.makedirs(os.path.join(root, company), exist_ok=True)
        with open(os.path.join(root, company, file_name), "w", encoding="utf-8") as f:
            json.dump({"tot": len(data), "data": data}, f, ensure_ascii=False)


def _norm(r: dict) -> tuple:
    out = []
    for c in COLUMNS:
        v = r[c]
        if isinstance(v, float) and math.isnan(v):
            v = None
        if hasattr(v, "to_pydatetime"):
            v = v.to_pydatetime()
        if hasattr(v, "isoformat"):
            v = v.isoformat()[:19]
        out.append(v)
    return tuple(out)


def test_exports_read_back_equal(spark, data_root, scratch_dir):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "ledger_rows.parquet")).to_pylist()
    rows = [{c: r.get(c) for c in COLUMNS} for r in table]
    root = os.path.join(scratch_dir, "exports")
    _write_exports(rows, root)

    got = sorted((_norm(r.asDict()) for r in read_exports(spark, f"{root}/*/*.json").collect()), key=repr)
    want = sorted((_norm(r) for r in rows), key=repr)
    assert got == want

    landed = land_exports(spark, f"{root}/*/*.json", os.path.join(scratch_dir, "landed"))
    assert landed.columns == COLUMNS
    assert sorted((_norm(r.asDict()) for r in landed.collect()), key=repr) == want


def test_landing_keeps_every_version_in_any_order(spark, data_root, scratch_dir):
    table = pq.read_table(os.path.join(data_root, "sf0.001", "ledger_rows.parquet")).to_pylist()
    rows = [{c: r.get(c) for c in COLUMNS} for r in table]
    versions: dict = {}
    for r in rows:
        versions.setdefault((r["company"], r["fiscal_year"]), set()).add(r["file_name"])
    (company, year), names = next((k, sorted(v)) for k, v in sorted(versions.items()) if len(v) > 1)
    out = os.path.join(scratch_dir, "landed")
    for name in reversed(names):  # the newest file first
        root = os.path.join(scratch_dir, name[:-5])
        _write_exports([r for r in rows if r["company"] == company and r["file_name"] == name], root)
        landed = land_exports(spark, os.path.join(root, company, name), out)
    assert {r["file_name"] for r in landed.select("file_name").distinct().collect()} == set(names)
    assert [r["file_name"] for r in latest_files(landed).collect()] == [names[-1]]


def test_stamps_are_utc_in_any_session_zone(spark):
    line = spark.createDataFrame([("00123", 2024, "result_2024_v01_20250102_030405.json")], "company string, fiscal_year int, file_name string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        made = latest_files(line).selectExpr("unix_timestamp(made_at) as at").first()["at"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert made == 1735787045
