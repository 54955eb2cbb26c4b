"""Reports without check SQL, compared with brute-force Python over small hand-built ledgers.

The ledgers hold odd rows on purpose: two export files of one company-year (only the newer counts), missing
and blank traders, missing amounts, unlisted and missing evidence codes, VAT-range slip numbers with spaces,
decimal and junk slip numbers, a month outside 01..12 and a missing account code.
"""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest

from jangbu import schema as S
from jangbu.functions.derive import with_ledger_columns
from jangbu.operators import approx
from jangbu.sources.ledger import current_rows
from tests.ledger_builder import as_dicts, current, evidence_name, ledger_df, line, source_type, trader_filled

OLD = "result_2024_v1_20250101_000000.json"
NEW = "result_2024_v2_20250201_000000.json"
C2 = "result_2023_v1_20240301_120000.json"

MONTHS = [f"{m:02d}" for m in range(1, 13)]


def _rows() -> list[tuple]:
    rows = [
        # Older export of c1/2024: must not count anywhere.
        line(1, file_name=OLD, net_amount=999_999),
        line(2, file_name=OLD, trader="gone", month="03", net_amount=5),
        # Newest export of c1/2024.
        line(1, file_name=NEW, net_amount=1000),
        line(2, file_name=NEW, net_amount=2000, month="01"),
        line(3, file_name=NEW, trader=None, net_amount=300, month="02"),
        line(4, file_name=NEW, trader="", net_amount=-50, month="02", evidence_type=None),
        line(5, file_name=NEW, net_amount=None, month="02", evidence_type=129.0),
        line(6, file_name=NEW, slip_no=" 50001 ", net_amount=700, month="03"),
        line(7, file_name=NEW, slip_no="50000.5", net_amount=11, month="03"),
        line(8, file_name=NEW, slip_no="abc", net_amount=13, month="13"),
        line(9, file_name=NEW, slip_no=None, net_amount=17, month="04", account_code=None),
        line(10, file_name=NEW, source=S.SOURCE_CARD_MISSING, evidence_type=88.5, net_amount=40, month="04"),
        line(11, file_name=NEW, pl_class=S.CLASS_REVENUE, sort_order=1, account="상품매출", account_code="40100",
             trader="buyer", net_amount=90_000, month="05"),
        line(12, file_name=NEW, account="여비교통비", account_code=None, trader="t2", net_amount=0, month="05"),
        line(13, file_name=NEW, account="여비교통비", account_code="81200", trader="t2", net_amount=8, month="06"),
    ]
    # A regular trader: about 1000 a month in 01..04 and 06..08, nothing in 05; the pair's last month is 09.
    amounts = {"01": 1000, "02": 1100, "03": 900, "04": 1000, "06": 1050, "07": 950, "08": 1000}
    rn = 100
    for month, amount in amounts.items():
        rows.append(line(rn, file_name=NEW, trader="regular", month=month, net_amount=amount))
        rn += 1
    # An irregular trader (amounts vary far too much) and one active only twice: neither is reported.
    for month, amount in {"01": 10, "02": 5000, "04": 3, "06": 90000}.items():
        rows.append(line(rn, file_name=NEW, trader="irregular", month=month, net_amount=amount))
        rn += 1
    for month in ("01", "02"):
        rows.append(line(rn, file_name=NEW, trader="twice", month=month, net_amount=500))
        rn += 1
    rows.append(line(rn, file_name=NEW, trader="late", month="09", net_amount=1))
    # A second company-year with one file and a repeated key.
    rows += [
        line(1, company="c2", fiscal_year=2023, file_name=C2, trader="t1", month="01", net_amount=10),
        line(2, company="c2", fiscal_year=2023, file_name=C2, trader="t1", month="01", net_amount=10),
        line(3, company="c2", fiscal_year=2023, file_name=C2, trader="t1", month="02", net_amount=None),
    ]
    return rows


@pytest.fixture(scope="module")
def built(spark):
    rows = _rows()
    led = with_ledger_columns(current_rows(ledger_df(spark, rows)))
    return led, current(as_dicts(rows))


def _account_codes(cur: list[dict]) -> dict:
    best = {}
    for r in cur:
        if r["account_code"] is None:
            continue
        k = (r["company"], r["fiscal_year"], r["account"])
        cand = (r["row_no"], r["account_code"])
        if k not in best or cand < best[k]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def _wide_expected(cur: list[dict], counting: bool) -> dict:
    codes = _account_codes(cur)
    short = {S.SOURCE_TYPE_VAT: "vat", S.SOURCE_TYPE_PLAIN: "plain", S.SOURCE_TYPE_CARD: "card"}
    out: dict = {}
    for r in cur:
        key = (r["company"], r["fiscal_year"], r["sort_order"], r["pl_class"], r["account"],
               trader_filled(r["trader"]), evidence_name(r["evidence_type"]))
        rec = out.setdefault(key, {f"{s}_{m}": 0 for s in ("vat", "plain", "card") for m in MONTHS} | {"total": 0})
        rec["account_code"] = codes.get((r["company"], r["fiscal_year"], r["account"]))
        amount = r["net_amount"]
        if amount is None:
            continue
        value = 1 if counting else amount
        if r["month"] in MONTHS:
            rec[f"{short[source_type(r['source'], r['slip_no'])]}_{r['month']}"] += value
        rec["total"] += value
    return out


def _month_change_expected(cur: list[dict], flat_pct: float = 5.0) -> dict:
    sums: dict = defaultdict(int)
    for r in cur:
        sums[(r["company"], r["fiscal_year"], r["pl_class"], r["month"])] += r["net_amount"] or 0
    out = {}
    by_class: dict = defaultdict(list)
    for (c, y, cls, m), amount in sums.items():
        by_class[(c, y, cls)].append((m, amount))
    for (c, y, cls), months in by_class.items():
        prev = None
        for m, amount in sorted(months):
            change = None if prev in (None, 0) else (amount - prev) / abs(prev) * 100.0
            trend = "▲" if change is not None and change > flat_pct else "▼" if change is not None and change < -flat_pct else "―"
            out[(c, y, cls, m)] = (amount, prev, change, trend)
            prev = amount
    return out


def _stopped_expected(cur: list[dict], min_months=3, max_cv=0.5) -> dict:
    monthly: dict = defaultdict(int)
    last: dict = {}
    for r in cur:
        if r["month"] not in MONTHS:
            continue
        k = (r["company"], r["fiscal_year"], trader_filled(r["trader"]), int(r["month"]))
        monthly[k] += r["net_amount"] or 0
        pair = (r["company"], r["fiscal_year"])
        last[pair] = max(last.get(pair, 0), int(r["month"]))
    active: dict = defaultdict(dict)
    for (c, y, t, m), amount in monthly.items():
        if amount != 0:
            active[(c, y, t)][m] = amount
    out = {}
    for (c, y, t), months in active.items():
        values = list(months.values())
        if len(values) < min_months:
            continue
        mean = statistics.fmean(values)
        sd = statistics.stdev(values)
        if mean == 0 or sd / abs(mean) > max_cv:
            continue
        for m in range(min(months), last[(c, y)] + 1):
            if m not in months:
                z = round(-mean / sd, 2) if sd > 0 else None
                out[(c, y, t, f"{m:02d}")] = (len(values), mean, z)
    return out


def _many_traders_rows() -> list[tuple]:
    # One account with 3000 distinct traders (each on two lines), one with 7 including '' and a null.
    rows = []
    rn = 1
    for i in range(3000):
        for _ in range(2):
            rows.append(line(rn, account="big", trader=f"tr{i:05d}", net_amount=(i * 37) % 100_003 - 500))
            rn += 1
    for t in ["a", "b", "c", "d", "e", "", None, "a"]:
        rows.append(line(rn, account="small", trader=t, net_amount=rn))
        rn += 1
    return rows


def test_approx_distinct_traders_within_contract_error(spark):
    rows = _many_traders_rows()
    led = with_ledger_columns(current_rows(ledger_df(spark, rows)))
    got = {r["account"]: r["traders"] for r in approx.approx_distinct_traders(led).collect()}
    exact: dict = defaultdict(set)
    for r in as_dicts(rows):
        if r["trader"] is not None:
            exact[r["account"]].add(r["trader"])
    assert set(got) == set(exact)
    for account, values in exact.items():
        n = len(values)
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[account] - n) <= allowed, (account, got[account], n)


def _rank_ok(values: list[int], v: int, q: float, eps: float = 0.01) -> bool:
    """True when ``v`` is a data value whose rank range among the sorted values is within eps*n of q*n."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    if upto == below:
        return False
    target = q * n
    nearest = min(max(target, below), upto)
    return abs(nearest - target) <= eps * n + 1


def test_approx_amount_quantiles_rank_error(spark):
    rows = _many_traders_rows() + [line(90_000, pl_class=S.CLASS_REVENUE, net_amount=None)]
    led = with_ledger_columns(current_rows(ledger_df(spark, rows)))
    values: dict = defaultdict(list)
    for r in as_dicts(rows):
        if r["net_amount"] is not None:
            values[r["pl_class"]].append(abs(r["net_amount"]))
    got = {r["pl_class"]: r for r in approx.approx_amount_quantiles(led).collect()}
    assert set(got) == set(values)
    for cls, vals in values.items():
        assert got[cls]["n"] == len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, got[cls][col], q), (cls, col, got[cls][col])
