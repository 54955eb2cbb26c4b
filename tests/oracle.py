"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as unordered row multisets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ledger_rows", "journal_lines", "vat_slips", "card_slips", "income_items", "companies", "account_codes", "opening_balances"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6, ignore: tuple = ()):
    """Spark rows and DuckDB rows must be equal multisets on the Spark columns (minus ``ignore``)."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck_rows(tables_dir, sql)
    missing = [c for c in cols if c not in dcols]
    assert not missing, f"check SQL lacks columns {missing}"
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i], digits) for i in idx) for r in drows]
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    assert len(got_sorted) == len(want_sorted), f"row count {len(got_sorted)} != {len(want_sorted)}"
    for a, b in zip(got_sorted, want_sorted):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
