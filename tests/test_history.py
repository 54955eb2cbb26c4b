"""The stored history gives back each export file as it was, and new files change only their company-years."""

import os

from jangbu.sources import history
from jangbu.sources.ledger import FILE_KEY, read_ledger


def test_ledger_as_of_each_file(spark, data_root, scratch_dir):
    ledger = read_ledger(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch_dir, "history")
    files = history.file_order(ledger).collect()
    company = next(f.company for f in files if f._next)
    history.store_history(ledger.where(~ledger.file_name.isin([f.file_name for f in files if f.company == company and not f._next])), path)
    history.store_history(ledger, path, ledger.where(ledger.company == company))
    stored = history.read_history(spark, path)
    columns = [*history.LINE_KEY, *history.CONTENT]
    for f in [f for f in files if f.company == company]:
        then = history.ledger_as_of(stored, f.made_at).where(stored.company == company).where(stored.fiscal_year == f.fiscal_year).select(*columns)
        lines = ledger.where(" and ".join(f"{k} = '{f[k]}'" for k in FILE_KEY)).select(*columns)
        assert then.exceptAll(lines).isEmpty() and lines.exceptAll(then).isEmpty() and not then.isEmpty()
