"""Small hand-built ledgers for tests: a helper to write lines tersely and the report-form derivations in
plain Python, so tests can compute expected results without Spark.

The rows are made up for the tests; they only follow the shape of a ledger export.
"""

from __future__ import annotations

import datetime as dt

from jangbu import schema as S
from jangbu.sources.ledger import LEDGER_SCHEMA

FIELDS = [f.name for f in LEDGER_SCHEMA.fields]

_DEFAULTS = {
    "company": "c1",
    "file_name": "result_2024_v1_20250101_000000.json",
    "fiscal_year": 2024,
    "source": S.SOURCE_JOURNAL,
    "statement": "손익계산서",
    "pl_class": S.CLASS_EXPENSE,
    "sort_order": 3,
    "account": "복리후생비",
    "account_code": "81100",
    "evidence_type": 86.0,
    "trader": "t1",
    "month": "01",
    "net_amount": 1000,
    "slip_no": "1",
    "acct_date": "20240102",
    "input_ts": dt.datetime(2024, 1, 3, 9, 0, 0),
}


def line(row_no: int, **values) -> tuple:
    """One ledger line as a tuple in LEDGER_SCHEMA order; unspecified fields take defaults or null."""
    rec = {**_DEFAULTS, "row_no": row_no, **values}
    return tuple(rec.get(f) for f in FIELDS)


def as_dicts(rows: list[tuple]) -> list[dict]:
    return [dict(zip(FIELDS, r)) for r in rows]


def ledger_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def trader_filled(t):
    return S.TRADER_UNSPECIFIED if t is None or t == "" else t


def evidence_name(e):
    names = dict(S.EVIDENCE_NAMES)
    if e is None:
        return S.EVIDENCE_NULL_NAME
    return names.get(e, str(float(e)))


def source_type(source, slip_no):
    if source == S.SOURCE_CARD_MISSING:
        return S.SOURCE_TYPE_CARD
    try:
        number = int((slip_no or "").strip())
    except ValueError:
        number = 0
    return S.SOURCE_TYPE_VAT if number >= S.VAT_SLIP_NO_MIN else S.SOURCE_TYPE_PLAIN


def stamp_key(file_name: str):
    """(stamp, version, name) of an export file name, the order in which the newest file wins."""
    parts = file_name[: -len(".json")].split("_")
    return (parts[3] + "_" + parts[4], int(parts[2][1:]), file_name)


def current(rows: list[dict]) -> list[dict]:
    """Lines of the newest file of each (company, fiscal_year)."""
    newest = {}
    for r in rows:
        k = (r["company"], r["fiscal_year"])
        if k not in newest or stamp_key(r["file_name"]) > stamp_key(newest[k]):
            newest[k] = r["file_name"]
    return [r for r in rows if newest[(r["company"], r["fiscal_year"])] == r["file_name"]]
