"""File readers, record positions and input schema checks on small hand-written files."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.schemas import LOAN_TEXT_COLUMNS, PAYMENT_TEXT_COLUMNS
from ledgerlake.sources.raw import SchemaMismatch, ingest_loans, ingest_payments

HEADER = ",".join(f'"{c}"' for c in LOAN_TEXT_COLUMNS)


def _csv_row(values):
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values)


def test_ingest_checks_schema(spark):
    good = spark.createDataFrame([], ", ".join(f"{c} string" for c in LOAN_TEXT_COLUMNS)
                                 + ", source_file string, line_number long")
    assert ingest_loans(good).columns == LOAN_TEXT_COLUMNS + ["source_file", "line_number"]
    with pytest.raises(SchemaMismatch):
        ingest_loans(good.drop("status"))
    with pytest.raises(SchemaMismatch):
        ingest_loans(good.withColumn("line_number", F.col("line_number").cast("int")))
    pays = spark.createDataFrame([], ", ".join(f"{c} string" for c in PAYMENT_TEXT_COLUMNS)
                                 + ", source_file string, line_number long")
    assert ingest_payments(pays).count() == 0
    with pytest.raises(SchemaMismatch):
        ingest_payments(pays.withColumnRenamed("amount", "amt"))
