"""Schemas of the raw inputs and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

LOAN_TEXT_COLUMNS = [
    "loan_id", "customer_id", "product_type", "principal_amount", "interest_rate",
    "term_months", "origination_date", "origination_channel", "status", "borrower_info",
]

PAYMENT_TEXT_COLUMNS = ["payment_id", "loan_id", "amount", "timestamp", "payment_method", "metadata"]

POSITION_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
]

RAW_LOANS = T.StructType(
    [T.StructField(c, T.StringType()) for c in LOAN_TEXT_COLUMNS] + POSITION_FIELDS)

RAW_LOAN_CHANGES = T.StructType(
    RAW_LOANS.fields + [T.StructField("extracted_at", T.TimestampType())])

RAW_PAYMENTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in PAYMENT_TEXT_COLUMNS] + POSITION_FIELDS)

STG_LOAN_COLUMNS = [
    "loan_id", "customer_id", "product_type", "principal_amount", "interest_rate",
    "term_months", "origination_date", "origination_channel", "status", "credit_score",
    "employment", "annual_income", "years_employed",
]

STG_PAYMENT_COLUMNS = [
    "payment_id", "loan_id", "amount", "timestamp_utc", "payment_method_type",
    "payment_last_four", "payment_bank", "source", "user_agent",
]

FCT_PAYMENT_COLUMNS = [
    "payment_id", "loan_id", "customer_id", "payment_date_key", "amount",
    "payment_method_type", "payment_last_four", "payment_bank", "source", "user_agent",
    "timestamp_utc",
]

# Outcome labels of staging, in the order the rules are tested.
LOAN_REJECT_REASONS = [
    "missing_key", "duplicate", "bad_principal", "bad_date", "missing_product",
    "bad_borrower_json", "bad_rate", "bad_term", "bad_borrower_fields",
]
PAYMENT_REJECT_REASONS = ["duplicate", "bad_amount", "bad_timestamp"]
