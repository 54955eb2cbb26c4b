"""Readers for the input tables (Parquet, one folder or file per table).

Each reader takes the folder that holds the tables; plans select only the columns they need, so the
Parquet scan reads just those (``ReadSchema`` in the plan) and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER_ROWS = "ledger_rows"
JOURNAL_LINES = "journal_lines"
VAT_SLIPS = "vat_slips"
CARD_SLIPS = "card_slips"
INCOME_ITEMS = "income_items"
COMPANIES = "companies"
ACCOUNT_CODES = "account_codes"
OPENING_BALANCES = "opening_balances"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``: ``name.parquet`` if present, else the folder ``name``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
