"""jangbu: ledger analytics on Spark.

Turns merged accounting-ledger exports and the raw journal, VAT-slip and card tables of many companies and
fiscal years into report tables in one distributed job. Every report is a DataFrame plan built from built-in
Spark SQL expressions; nothing is gathered on the driver beyond small, size-checked lookup tables.
"""

from jangbu.session import get_session

__all__ = ["get_session"]
