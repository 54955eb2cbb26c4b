"""Year-end statements and VAT filing on small tables whose results are worked out by hand. All rows are made up."""

from __future__ import annotations

from jangbu.operators import books, vat_filing
from tests.test_books import JOURNAL, entry, table

OPENING = "company string, fiscal_year int, cd_acctit string, cd_trade string, mn_debit long, mn_credit long"
CODES = "cd_acctit string, nm_acctit string, gr_name string"
SLIPS = (
    "sq_vat long, company string, da_date string, no_acct int, ty_mth int, ty_mth2 int, cd_trade string, mn_mnam long, mn_vat long, mn_sum long, "
    "dt_send string, no_ntsappr string, cd_notdedct string"
)
BANK, RECEIVABLE, PAYABLE, SALES, RENT = "10300", "10800", "25300", "40100", "81900"


def opening(year, account, debit=0, credit=0, trade=None):
    return {"company": "c1", "fiscal_year": year, "cd_acctit": account, "cd_trade": trade, "mn_debit": debit, "mn_credit": credit}


def codes(spark):
    return table(spark, CODES, [{"cd_acctit": BANK, "nm_acctit": "보통예금", "gr_name": "당좌자산"}])


def slip(key, number, kind, supply, vat, **more):
    row = {"company": "c1", "da_date": "20240520", "ty_mth": 1 if kind < 50 else 2, "cd_trade": "t1", "mn_sum": supply + vat}
    return {"sq_vat": key, "no_acct": number, "ty_mth2": kind, "mn_mnam": supply, "mn_vat": vat, **row, **more}


def test_trial_balance_starts_from_all_opening_rows(spark):
    lines = [
        entry(1, debit=100, cd_acctit=BANK, key_gr=1), entry(2, credit=70, cd_acctit=PAYABLE), entry(3, credit=30, cd_acctit=SALES, key_gr=14),
        entry(4, debit=9, cd_acctit="15300", key_gr=2), entry(5, debit=1000, cd_acctit=BANK, key_gr=1, da_date="20240231"), entry(6, debit=None, credit=None, cd_acctit=BANK, key_gr=1),
    ]
    start = [opening(2024, PAYABLE, credit=50, trade="t1"), opening(2024, PAYABLE, credit=5, trade="t2"), opening(2025, BANK, debit=7)]
    found = books.trial_balance(table(spark, JOURNAL, lines), table(spark, OPENING, start), codes(spark)).collect()
    assert {(r.fiscal_year, r.cd_acctit): (r.account, r.statement, r.opening, r.debit, r.credit, r.closing) for r in found} == {
        (2024, BANK): ("보통예금", "BS", 0, 100, 0, 100), (2024, PAYABLE): (None, "BS", -55, 0, 70, -125),
        (2024, "15300"): (None, "PL", 0, 9, 0, 9), (2025, BANK): ("보통예금", "BS", 7, 0, 0, 7),
    }


def test_cash_flow_sums_to_the_change_in_cash(spark):
    lines = [
        entry(1, debit=500, cd_acctit=BANK), entry(2, credit=500, cd_acctit=RECEIVABLE),
        # Debits and credits of this slip differ by 10.
        entry(3, credit=200, cd_acctit=BANK, no_acct=2), entry(4, debit=200, cd_acctit=RENT, no_acct=2), entry(5, debit=10, cd_acctit=PAYABLE, no_acct=2),
        entry(6, debit=40, cd_acctit=RENT, no_acct=3), entry(7, credit=40, cd_acctit=PAYABLE, no_acct=3),
        entry(8, debit=70, cd_acctit=BANK, da_date="20240201"), entry(9, credit=70, cd_acctit=None, da_date="20240201"),
        entry(10, debit=70, cd_acctit=BANK, da_date=None),
    ]
    found = books.cash_flow(table(spark, JOURNAL, lines), codes(spark)).collect()
    assert {(r.month, r.cd_acctit): r.amount for r in found} == {(1, RECEIVABLE): 500, (1, RENT): -200, (1, PAYABLE): -10, (1, None): 10, (2, None): 70}
    assert len(found) == 5


def test_balances_are_carried_from_the_latest_opening(spark):
    lines = [
        entry(1, debit=50, cd_acctit=BANK, key_gr=1, da_date="20230301"), entry(2, credit=50, cd_acctit=SALES, key_gr=14, da_date="20230301"),
        entry(3, debit=5, cd_acctit=BANK, key_gr=1), entry(4, credit=5, cd_acctit=PAYABLE, cd_trade="t1"),
    ]
    start = [opening(2023, BANK, debit=100), opening(2024, BANK, debit=160)]
    carried = books.year_end_carry_forward(table(spark, JOURNAL, lines), table(spark, OPENING, start))
    assert {(r.fiscal_year, r.cd_acctit, r.cd_trade): (r.carried, r.recorded, r["diff"]) for r in carried.collect()} == {
        (2024, BANK, ""): (150, 160, 10), (2024, books.RETAINED_EARNINGS, ""): (-50, 0, 50),
        (2025, BANK, ""): (165, None, None), (2025, PAYABLE, "t1"): (-5, None, None),
    }
    missing = books.missing_openings(carried).collect()
    assert {(r.fiscal_year, r.cd_acctit, r.cd_trade, r.mn_debit, r.mn_credit) for r in missing} == {(2025, BANK, None, 165, 0), (2025, PAYABLE, "t1", 0, 5)}


def test_each_tax_invoice_counts_once(spark):
    slips = [
        slip(1, 50001, 11, 100, 10, dt_send="20240521"), slip(2, 50001, 11, 999, 99), slip(3, 50002, 51, 200, 20, no_ntsappr=" "),
        slip(4, 50003, 53, 300, 0), slip(5, 50004, 54, 400, 40, no_ntsappr="a"), slip(6, 50005, 51, 5, 1, da_date="x"), slip(7, 50006, 52, 1, 0, cd_trade=None),
    ]
    found = vat_filing.tax_invoice_totals(table(spark, SLIPS, slips)).collect()
    assert {(r.quarter, r.side, r.cd_trade, r.e_invoice): (r.invoices, r.supply, r.vat) for r in found} == {
        (2, "매출", "t1", "Y"): (1, 100, 10), (2, "매입", "t1", "N"): (1, 200, 20), (2, "매입", "t1", "Y"): (1, 400, 40), (2, "매입", None, "N"): (1, 1, 0),
    }


def test_register_and_journal_are_compared_by_slip(spark):
    def posted(number, debits, credits):
        sides = [("debit", debits), ("credit", credits)]
        return [entry(number * 10 + i, cd_acctit=a, no_acct=number, da_date="20240520", **{side: v}) for side, of in sides for i, (a, v) in enumerate(of.items())]

    slips = [
        slip(1, 50001, 11, 100, 10), slip(2, 50002, 51, 200, 20), slip(3, 50003, 53, 300, 30), slip(4, 50004, 51, 1, 0), slip(5, 50005, 11, -50, -5),
        slip(6, 50001, 11, 7, 7),
    ]
    lines = [
        *posted(50001, {RECEIVABLE: 110}, {SALES: 100, "25500": 10}), *posted(50002, {RENT: 200, "13500": 20}, {PAYABLE: 220}),
        *posted(50003, {RENT: 300, "13500": 30}, {PAYABLE: 330}), *posted(50005, {SALES: 50, "25500": 5}, {RECEIVABLE: 55}),
        *posted(50009, {RENT: 8}, {PAYABLE: 8}), *posted(7, {RENT: 8}, {PAYABLE: 8}),
    ]
    found = vat_filing.vat_journal_check(table(spark, SLIPS, slips), table(spark, JOURNAL, lines)).collect()
    assert {r.no_acct: (r.register_total, r.journal_total, r.register_vat, r.journal_vat, r.result) for r in found} == {
        50001: (110, 110, 10, 10, "ok"), 50002: (220, 220, -20, -20, "ok"), 50003: (330, 330, 0, -30, "differs"),
        50004: (1, None, 0, None, "unposted"), 50005: (-55, 55, -5, -5, "ok"), 50009: (None, 8, None, 0, "unregistered"),
    }
