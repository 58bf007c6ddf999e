"""Landed loan rows as the plain-Python model takes them."""

from pyspark.sql import functions as F

from ledgerlake.functions.json import repair_json


def loan_rows(df):
    """The rows as dicts, with the repaired borrower text in ``repaired``."""
    return [r.asDict() for r in df.withColumn("repaired", repair_json(F.col("borrower_info"))).collect()]
