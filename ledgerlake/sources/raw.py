"""Raw landing: typed-as-text loan and payment rows with their file position.

The landed tables are ``loan_records``, ``loan_changes`` and ``payment_events``
(one Parquet dataset each under a tables directory). Every business field is
text; ``source_file`` and ``line_number`` give file order, which deduplication
depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.schemas import RAW_LOAN_CHANGES, RAW_LOANS, RAW_PAYMENTS


class SchemaMismatch(ValueError):
    """Raised when a landed input does not carry the expected columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Return ``df`` with exactly the expected columns, or raise ``SchemaMismatch``.

    Names and types must match; nullability is not compared. Nothing is
    repaired or dropped silently.
    """
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise SchemaMismatch(
            f"{what}: expected columns {[(n, t.simpleString()) for n, t in want]}, "
            f"got {[(n, t.simpleString()) for n, t in got]}")
    return df.select(*expected.fieldNames())


def ingest_loans(df: DataFrame) -> DataFrame:
    """Raw loan snapshot rows: every row, duplicate and dirty value kept as text."""
    return check_schema(df, RAW_LOANS, "loan records")


def ingest_loan_changes(df: DataFrame) -> DataFrame:
    """Raw daily loan change rows, with their extract time."""
    return check_schema(df, RAW_LOAN_CHANGES, "loan changes")


def ingest_payments(df: DataFrame) -> DataFrame:
    """Raw payment event lines: every line, repeat and dirty value kept as text."""
    return check_schema(df, RAW_PAYMENTS, "payment events")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed Parquet table from a tables directory."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_loans(read_table(spark, tables_dir, "loan_records"))


def read_loan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_loan_changes(read_table(spark, tables_dir, "loan_changes"))


def read_payment_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_payments(read_table(spark, tables_dir, "payment_events"))


def read_serviced_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of the portfolio whose payments are known in full."""
    return ingest_loans(read_table(spark, tables_dir, "serviced_loans"))


def read_serviced_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment of the serviced loans."""
    return ingest_payments(read_table(spark, tables_dir, "serviced_payments"))
