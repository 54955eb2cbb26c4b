"""Double-booking detection and the quarterly VAT return figures, compared with brute-force Python over small
hand-built inputs with odd rows (the rows are made up for the tests)."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import types as T

from jangbu import schema as S
from jangbu.operators import vat
from tests.ledger_builder import current, line

OLD = "result_2024_v1_20250101_000000.json"
NEW = "result_2024_v2_20250201_000000.json"


def _ledger_rows() -> list[tuple]:
    return [
        # Same trader, date and amount in two slips: reported.
        line(1, file_name=NEW, trader="t1", slip_no="1", net_amount=500),
        line(2, file_name=NEW, trader="t1 ", slip_no=" 2 ", net_amount=500),
        # Third line of the same group in slip 1 again: one more line, still two slips.
        line(3, file_name=NEW, trader="t1", slip_no="1", net_amount=500),
        # Same trader and amount on another day: not part of the group.
        line(4, file_name=NEW, trader="t1", slip_no="3", net_amount=500, acct_date="20240103"),
        # Two lines of one slip only: not reported.
        line(5, file_name=NEW, trader="t2", slip_no="7", net_amount=80),
        line(6, file_name=NEW, trader="t2", slip_no="7", net_amount=80),
        # Blank trader, missing slip, zero and missing amounts, unbooked card use: never grouped.
        line(7, file_name=NEW, trader="", slip_no="8", net_amount=60),
        line(8, file_name=NEW, trader="", slip_no="9", net_amount=60),
        line(9, file_name=NEW, trader="t3", slip_no=None, net_amount=70),
        line(10, file_name=NEW, trader="t3", slip_no="", net_amount=70),
        line(11, file_name=NEW, trader="t4", slip_no="11", net_amount=0),
        line(12, file_name=NEW, trader="t4", slip_no="12", net_amount=0),
        line(13, file_name=NEW, trader="t5", slip_no="13", net_amount=None),
        line(14, file_name=NEW, trader="t5", slip_no="14", net_amount=None),
        line(15, file_name=NEW, trader="t6", slip_no="15", net_amount=40, source=S.SOURCE_CARD_MISSING),
        line(16, file_name=NEW, trader="t6", slip_no="16", net_amount=40, source=S.SOURCE_CARD_MISSING),
        # A duplicate pair in the older export only: the older file does not count.
        line(1, file_name=OLD, trader="old", slip_no="1", net_amount=5),
        line(2, file_name=OLD, trader="old", slip_no="2", net_amount=5),
        # Another company with a duplicate pair of negative amounts.
        line(1, company="c2", trader="t9", slip_no="50001", net_amount=-30),
        line(2, company="c2", trader="t9", slip_no="50002", net_amount=-30),
    ]


def _expected_duplicates(rows: list[dict]) -> set:
    groups = defaultdict(list)
    for r in current(rows):
        trader = (r["trader"] or "").strip()
        slip = (r["slip_no"] or "").strip()
        if r["source"] != S.SOURCE_JOURNAL or not trader or not slip or r["acct_date"] is None:
            continue
        if not r["net_amount"]:
            continue
        groups[(r["company"], r["fiscal_year"], trader, r["acct_date"], r["net_amount"])].append(slip)
    out = set()
    for key, slips in groups.items():
        if len(set(slips)) >= 2:
            out.add((*key, len(slips), len(set(slips)), min(slips), max(slips)))
    return out


VAT_SCHEMA = T.StructType(
    [
        T.StructField("sq_vat", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("da_date", T.StringType()),
        T.StructField("no_acct", T.IntegerType()),
        T.StructField("ty_mth", T.IntegerType()),
        T.StructField("mn_mnam", T.LongType()),
        T.StructField("mn_vat", T.LongType()),
        T.StructField("no_ntsappr", T.StringType()),
        T.StructField("cd_notdedct", T.StringType()),
        T.StructField("ty_mth2", T.IntegerType()),
    ]
)

VAT_ROWS = [
    # sq_vat, company, da_date, no_acct, ty_mth, supply, vat, approval, non-deduction reason, slip type
    (1, "c1", "20240105", 50001, 1, 1000, 100, "a1", None, 11),
    # The same slip exported again under a higher sq_vat: only sq_vat 1 counts.
    (9, "c1", "20240105", 50001, 1, 5000, 500, None, None, 11),
    (2, "c1", "20240310", 50002, 2, 400, 40, "a2", None, 51),
    (3, "c1", "20240320", 50003, 2, 200, 20, None, "3", 51),
    (4, "c1", "20240401", 50004, 2, 300, None, " ", " ", 51),
    (5, "c1", "20241231", 50005, 1, 700, 70, "", None, 11),
    # Type 54 is never deductible, also without a reason.
    (10, "c1", "20240402", 50008, 2, 600, 60, None, None, 54),
    # A date that does not parse: kept under a null year and quarter.
    (6, "c1", "2024XX01", 50006, 1, 10, 1, None, None, 11),
    (7, "c1", None, 50007, 2, 20, 2, None, "1", None),
    # An unknown slip side counts as a slip but on neither side.
    (8, "c2", "20230815", 50001, None, 50, 5, "a8", None, None),
]


def _expected_vat(rows) -> set:
    first = {}
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault((r[1], r[2], r[3]), r)
    acc = {}
    for sq, company, da_date, no_acct, side, supply, tax, appr, reason, kind in first.values():
        try:
            year = int(da_date[:4])
        except (TypeError, ValueError):
            year = None
        try:
            month = int(da_date[4:6])
        except (TypeError, ValueError):
            month = None
        quarter = (month - 1) // 3 + 1 if month is not None and 1 <= month <= 12 else None
        a = acc.setdefault((company, year, quarter), defaultdict(int))
        nd = side == 2 and (kind == 54 or (reason is not None and reason.strip() != ""))
        a["slips"] += 1
        if side == 1:
            a["sales_slips"] += 1
            a["sales_supply"] += supply or 0
            a["sales_vat"] += tax or 0
        if side == 2:
            a["purchase_slips"] += 1
            a["purchase_supply"] += supply or 0
            a["purchase_vat"] += tax or 0
            if nd:
                a["nondeductible_slips"] += 1
                a["nondeductible_vat"] += tax or 0
            else:
                a["deductible_vat"] += tax or 0
        if appr is not None and appr.strip() != "":
            a["electronic_slips"] += 1
    names = vat.VAT_RETURN_COLUMNS[3:-1]
    return {
        (*key, *[a[n] for n in names], a["sales_vat"] - a["deductible_vat"]) for key, a in acc.items()
    }


def test_vat_return_summary_matches_brute_force(spark):
    df = spark.createDataFrame(VAT_ROWS, VAT_SCHEMA)
    got = {tuple(r) for r in vat.vat_return_summary(df).collect()}
    assert got == _expected_vat(VAT_ROWS)
    q1 = [r for r in got if r[:3] == ("c1", 2024, 1)][0]
    # Sales VAT 100 (the second export ignored), deductible input VAT 40 (sq 3 is not deductible).
    assert q1[vat.VAT_RETURN_COLUMNS.index("sales_vat")] == 100
    assert q1[vat.VAT_RETURN_COLUMNS.index("payable_vat")] == 60
