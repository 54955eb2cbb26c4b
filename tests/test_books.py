"""Books, card uses and counterparties on small tables whose results are worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from jangbu import schema as S
from jangbu.functions.derive import with_ledger_columns
from jangbu.functions.numbering import numbered
from jangbu.operators import card_booking, open_items, peers
from jangbu.plans import catalog
from jangbu.sources import raw_exports
from tests.ledger_builder import ledger_df, line

JOURNAL = (
    "key_acctit long, company string, da_date string, no_acct int, sq_line int, cd_acctit string, nm_acctit string, key_gr int, nm_gubun_bungae string, "
    "ty_gubn int, mn_bungae1 long, mn_bungae2 long, no_exter2 int, nm_trade string, cd_trade string, nm_remark string, nm_yuh string, dt_insert timestamp"
)
CARDS = (
    "sq_sbook long, company string, da_sbook string, nm_trade string, mn_total long, ty_jungstat int, ty_gongjea int, cd_acctit_cha string, "
    "nm_acctit_cha string, cd_acctit_dae string, bizcond string, bizcate string"
)


def table(spark, schema, rows):
    names = [part.split()[0] for part in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def entry(key, debit=0, credit=0, **more):
    row = {"company": "c1", "da_date": "20240105", "no_acct": 1, "sq_line": key, "cd_acctit": "25300", "nm_acctit": "미지급금", "key_gr": 7, "no_exter2": 88,
           "dt_insert": dt.datetime(2024, 1, 6), "mn_bungae1": debit, "mn_bungae2": credit}
    return {"key_acctit": key, **row, **more}


def use(key, amount, status, **more):
    row = {"company": "c1", "da_sbook": "20240105", "nm_trade": "가게", "mn_total": amount, "ty_jungstat": status, "cd_acctit_dae": "25300"}
    return {"sq_sbook": key, **row, **more}


def test_numbers_of_a_dominant_group(spark):
    rows = [("hot", i) for i in range(3000)] + [(None, i) for i in range(50)] + [(f"g{i % 9}", i) for i in range(90)]
    random.Random(1).shuffle(rows)
    found = numbered(spark.createDataFrame(rows, "g string, x int").repartition(5), ["g"], ["x"], "n").collect()
    expected, seen = {}, {}
    for g, x in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        seen[g] = seen.get(g, 0) + 1
        expected[g, x] = seen[g]
    assert {(r.g, r.x): r.n for r in found} == expected and len(found) == len(rows)


def test_card_uses_take_each_line_once(spark):
    lines = [entry(10, credit=500), entry(11, credit=500), entry(12, debit=70), entry(13, credit=9), entry(14, debit=500, cd_acctit="81100"), entry(15, credit=8, no_exter2=0)]
    uses = [use(1, 500, 1), use(2, 500, 2), use(3, 500, 2), use(4, 500, 2), use(5, -70, 5), use(6, 500, 6), use(7, 8, 3)]
    journal, cards = table(spark, JOURNAL, lines), table(spark, CARDS, uses)
    matches = card_booking.card_journal_match(cards, journal)
    assert {r.sq_sbook: (r.key_acctit, r.result) for r in matches.collect()} == {
        1: (None, "open"), 2: (10, "ok"), 3: (11, "ok"), 4: (None, "missing"), 5: (12, "double"), 7: (None, "open"),
    }
    assert [r.key_acctit for r in card_booking.unmatched_lines(matches, journal, cards).collect()] == [13]


def test_accounts_are_suggested_from_the_nearest_history(spark):
    booked = lambda key, code, **more: use(key, 1, 2, cd_acctit_cha=code, **more)
    history = [
        booked(1, "2", nm_trade=" 가게 "), booked(2, "1"), booked(3, "9", company="c2"), booked(4, "9", company="c2"), booked(5, "9", company="c3", bizcate="음식"),
        booked(6, " ", nm_trade="없음"), booked(7, "5", nm_trade=None, bizcate="음식"), booked(8, "5", nm_trade=" ", bizcate="음식"),
    ]
    asks = [use(20, 1, 1), use(21, 1, 5, company="c4", cd_acctit_cha=""), use(22, 1, 1, nm_trade=None, bizcate="음식"), use(23, 1, 1, nm_trade="없음"), use(24, 1, 3), use(25, 1, 1, cd_acctit_cha="7")]
    found = card_booking.card_account_suggestions(table(spark, CARDS, history + asks)).collect()
    assert {r.sq_sbook: (r.cd_acctit, r.basis, r.uses, r.share and round(r.share, 6)) for r in found} == {
        20: ("1", "company", 1, 50.0), 21: ("9", "merchant", 3, 60.0), 22: ("5", "category", 2, 66.666667), 23: (None, None, 0, None),
    }


def test_settlements_pay_the_oldest_items(spark):
    item = lambda key, day, amount, **more: entry(key, debit=amount, da_date=day, cd_acctit="10800", **{"cd_trade": "t", **more})
    lines = [
        item(1, "20240101", 100), item(2, "20240704", 100), item(3, "20241002", 100), item(4, "20241201", 100),
        entry(5, credit=250, da_date="20240102", cd_acctit="10800", cd_trade="t"),
        item(6, "20240230", 77), item(7, "20240301", 5, cd_trade=None), entry(8, credit=9, da_date="20240302", cd_acctit="10800", cd_trade=""),
        entry(9, credit=40, da_date="20231231", cd_acctit="25100", cd_trade="s"),
    ]
    opening = spark.createDataFrame(
        [(1, "c1", 2024, "10800", "t", 30, 0), (2, "c1", 2024, "25300", None, 5, 65), (3, "c1", 2024, "10300", None, 5, 0)],
        "key_open long, company string, fiscal_year int, cd_acctit string, cd_trade string, mn_debit long, mn_credit long",
    )
    journal = table(spark, JOURNAL, lines)
    assert {tuple(r[1:4]): tuple(r[4:]) for r in open_items.open_items_aging(journal, opening).collect()} == {
        (2024, "10800", "t"): (180, 100, 80, 0, 0),  # 430 less 250: the opening item, January and 120 of the rest are paid
        (2024, "10800", ""): (-4, 0, 0, 0, 0),
        (2023, "25100", "s"): (40, 40, 0, 0, 0),
        (2024, "25300", ""): (60, 0, 0, 0, 60),
    }
    assert [r.key_acctit for r in open_items.undated_lines(journal).collect()] == [6]


def test_peers_without_an_account_count_as_zero(spark):
    rows, sales = [], {"a": 1000, "b": 1000, "c": 200, "d": 100, "e": 0, "f": 100}
    for company, amount in sales.items():
        rows.append(line(0, company=company, pl_class=S.CLASS_REVENUE, account="매출", net_amount=amount))
    rows += [line(1, company="a", account="임차료", net_amount=100), line(1, company="c", account="임차료", net_amount=40), line(2, company="d", account="임차료", net_amount=-5)]
    rows += [line(1, company="f", account="접대비", net_amount=50), line(1, company="e", account="기타", net_amount=50)]
    companies = spark.createDataFrame([(c, "소매" if c != "f" else "제조") for c in sales], "company string, nm_upte string")
    found = peers.peer_comparison(with_ledger_columns(ledger_df(spark, rows)), companies).collect()
    assert {(r.company, r.account): (r.amount, r.share, r.peers, r.peer_median, r["rank"]) for r in found} == {
        ("a", "임차료"): (100, 10.0, 4, 5.0, 2), ("b", "임차료"): (0, 0.0, 4, 5.0, 3), ("c", "임차료"): (40, 20.0, 4, 5.0, 1), ("d", "임차료"): (-5, -5.0, 4, 5.0, 4),
        ("f", "접대비"): (50, 50.0, 1, 50.0, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_ledger_keeps_every_row(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    merged = catalog.build_merged_ledger(spark, tables)
    double = catalog.card_journal_match(spark, tables).where("result = 'double'").count()
    assert merged.count() == catalog.classify_journal(spark, tables).count() + catalog.card_unreflected(spark, tables).count() - double
    places = merged.groupBy("company", "fiscal_year").agg(F.count_distinct("row_no").alias("n"), F.count("row_no").alias("all"), F.max("row_no").alias("last"))
    assert places.where("n <> all or last <> all - 1").count() == 0


def test_raw_export_files_land_with_headers_and_names(spark, scratch_dir):
    def write(company, name, rows):
        os.makedirs(f"{scratch_dir}/in/{company}", exist_ok=True)
        with open(f"{scratch_dir}/in/{company}/{name}", "w") as file:
            json.dump({"tot": len(rows), "data": rows}, file, ensure_ascii=False)

    slip = {"sq_vat": 1, "da_date": "20240115", "no_acct": "50001", "ty_mth": 2, "ty_mth2": 54, "mn_sum": 1100.0, "nm_trade": "가게"}
    write("회사 1", "20240101000000_m_smarta_x_매입매출전표입력.json", [slip, slip])
    write("회사 1", "20240201000000_m_smarta_x_매입매출전표입력.json", [slip, {**slip, "da_date": "2024-1-5", "ty_mth2": None}])
    write("c2", "20230101000000_m_smarta_x_매입매출전표입력.json", [{**slip, "ty_mth2": 51, "mn_sum": "x"}])
    write("c2", "20230101000000_m_smarta_x_분개장.json", [{"da_date": "20240101"}])
    rows = raw_exports.read_raw_export(spark, f"{scratch_dir}/in", raw_exports.SLIPS)
    raw_exports.land(rows, raw_exports.SLIPS, f"{scratch_dir}/out")
    stored = spark.read.parquet(f"{scratch_dir}/out/매입매출").collect()
    assert sorted((r["회사"], r["년도"], r["전표번호"], r["합계금액"], r["매입매출"], r["유형"], r["부가세율"], r["공제여부"]) for r in stored if r["회사"] != "c2") == [
        ("회사 1", 2024, 50001, 1100, "매입", "불공", 10, False)
    ]
    assert [(r["합계금액"], r["공제여부"]) for r in stored if r["회사"] == "c2"] == [(None, True)]
    assert [r["거래일자"] for r in spark.read.parquet(f"{scratch_dir}/out/_quarantine/매입매출").collect()] == ["2024-1-5"]
    assert {tuple(r) for r in raw_exports.intake(rows, raw_exports.SLIPS).collect()} == {
        ("매입매출", "회사 1", 2024, 54, "불공", 1, 1100), ("매입매출", "회사 1", None, None, None, 1, 1100), ("매입매출", "c2", 2024, 51, "과세", 1, 0),
    }
