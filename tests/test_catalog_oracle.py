"""Every catalog report that has check SQL must give the same rows in Spark and DuckDB on the same tables."""

import os

import pytest

from jangbu.plans.catalog import CATALOG
from tests.oracle import assert_same

CHECKED = sorted(name for name, (_, sql) in CATALOG.items() if sql)
# Columns whose value is a run time or otherwise not fixed by the inputs.
NOT_FIXED = {"run_meta": ("created_at",)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_check_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    runner, sql = CATALOG[name]
    assert_same(runner(spark, tables), tables, sql, ignore=NOT_FIXED.get(name, ()))


@pytest.mark.parametrize("name", sorted(CATALOG))
def test_report_runs_on_smallest_tables(spark, data_root, name):
    runner, _ = CATALOG[name]
    df = runner(spark, os.path.join(data_root, "sf0.001"))
    assert df.count() >= 0
