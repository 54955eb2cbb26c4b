"""The trial balance of movements compared with brute-force Python over a small hand-built journal with odd
rows (the journal lines are made up for the test)."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import types as T

from jangbu.operators import journal

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("key_acctit", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("da_date", T.StringType()),
        T.StructField("no_acct", T.IntegerType()),
        T.StructField("cd_acctit", T.StringType()),
        T.StructField("nm_acctit", T.StringType()),
        T.StructField("key_gr", T.IntegerType()),
        T.StructField("no_exter2", T.IntegerType()),
        T.StructField("mn_bungae1", T.LongType()),
        T.StructField("mn_bungae2", T.LongType()),
    ]
)

ROWS = [
    # One slip: cash debit against sales credit.
    (1, "c1", "20240105", 1, "10300", "보통예금", 1, 86, 1100, 0),
    (2, "c1", "20240105", 1, "40100", "상품매출", 14, 86, 0, 1000),
    (3, "c1", "20240105", 1, "25500", "부가세예수금", 8, 86, 0, 100),
    # The same sales line posted twice under another key: both postings count.
    (4, "c1", "20240105", 1, "40100", "상품매출", 14, 86, 0, 1000),
    # Second slip on the same account, same day: two slips for 10300.
    (5, "c1", "20240105", 2, "10300", "보통예금", 1, 90, 0, 300),
    (6, "c1", "20240105", 2, "81100", "복리후생비", 19, 90, 300, 0),
    # Closing transfers (evidence 7 and 27) count and are shown apart.
    (7, "c1", "20241231", 3, "40100", "상품매출", 14, 7, 2000, 0),
    (8, "c1", "20241231", 3, "37500", "이월이익잉여금", 13, 27, 0, 2000),
    # Inventory account: balance sheet by its group.
    (9, "c1", "20240301", 4, "14600", "상품", 5, 5, 700, 0),
    # Missing amounts, missing evidence, missing slip number and account name.
    (10, "c1", "20240301", None, "14600", None, 5, None, None, 50),
    (11, "c1", "20240301", 5, "14600", "상품", 5, None, 20, None),
    # Unknown group, missing account code, missing date.
    (12, "c1", "20240302", 6, "99900", "기타", 2, 1, 10, 0),
    (13, "c1", "20240302", 6, None, None, None, 1, 0, 10),
    (14, "c1", None, 7, "10300", "보통예금", 1, 1, 5, 0),
    # Another year and another company with the same account.
    (15, "c1", "20230105", 1, "10300", "보통예금", 1, 86, 40, 0),
    (16, "c2", "20240105", 1, "10300", "보통예금", 1, 86, 0, 40),
]


def _statement(key_gr):
    if key_gr is None:
        return None
    if 14 <= key_gr <= 21:
        return "PL"
    if key_gr == 1 or 3 <= key_gr <= 13:
        return "BS"
    return None


def _expected() -> dict:
    acc = defaultdict(lambda: {"names": set(), "groups": set(), "debit": 0, "credit": 0, "closing": 0, "lines": 0, "slips": set()})
    for _, company, da_date, no_acct, code, name, key_gr, ev, d, c in ROWS:
        year = int(da_date[:4]) if da_date else None
        a = acc[(company, year, code)]
        if name is not None:
            a["names"].add(name)
        if key_gr is not None:
            a["groups"].add(key_gr)
        d, c = d or 0, c or 0
        a["debit"] += d
        a["credit"] += c
        if ev in (7, 27):
            a["closing"] += d - c
        a["lines"] += 1
        a["slips"].add((da_date, no_acct))
    out = {}
    for key, a in acc.items():
        group = max(a["groups"]) if a["groups"] else None
        out[key] = (
            max(a["names"]) if a["names"] else None,
            group,
            _statement(group),
            a["debit"],
            a["credit"],
            a["debit"] - a["credit"],
            a["closing"],
            a["lines"],
            len(a["slips"]),
        )
    return out


def test_account_movements_match_brute_force(spark):
    df = journal.account_movements(spark.createDataFrame(ROWS, JOURNAL_SCHEMA))
    got = {
        (r["company"], r["fiscal_year"], r["cd_acctit"]): (
            r["nm_acctit"], r["key_gr"], r["statement"], r["debit"], r["credit"], r["net_debit"], r["closing_net"],
            r["lines"], r["slips"],
        )
        for r in df.collect()
    }
    assert got == _expected()


def test_net_over_accounts_equals_net_of_lines(spark):
    # Summed over the accounts of a company-year, the net debit is the net of its lines, so an unbalanced
    # book (the repeated sales line, the one-sided rows) shows as a non-zero total.
    df = journal.account_movements(spark.createDataFrame(ROWS, JOURNAL_SCHEMA))
    totals = {
        (r["company"], r["fiscal_year"]): r["net"]
        for r in df.groupBy("company", "fiscal_year").agg({"net_debit": "sum"}).withColumnRenamed("sum(net_debit)", "net").collect()
    }
    lines = defaultdict(int)
    for _, company, da_date, *_rest, d, c in ROWS:
        lines[(company, int(da_date[:4]) if da_date else None)] += (d or 0) - (c or 0)
    assert totals == dict(lines)
