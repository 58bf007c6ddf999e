"""Formal data contract for landed records: field-by-field validation and quarantine.

Staging is forgiving (it repairs JSON, accepts several date layouts and
money formats); the contract here states the canonical form each source
system should send, so that drift can be measured and reported to the
sender. Every rule is a column expression over the record and its parsed
parts; each table is validated in one pass that emits one row per (record,
violated rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_utc_timestamp
from ledgerlake.functions.json import STRICT_JSON
from ledgerlake.functions.text import once

# Canonical values the landed records should use.
LOAN_ID = r"^L[0-9]{10}\z"
CUSTOMER_ID = r"^C[0-9]{10}\z"
PAYMENT_ID = r"^P[0-9]{12}\z"
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]{1,2})?\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
PLAIN_INTEGER = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ZONED_TIMESTAMP = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
PRODUCT_TYPES = ["personal", "auto", "mortgage", "student"]
CHANNELS = ["partner", "branch", "online", "broker"]
STATUSES = ["active", "closed", "default", "charged_off"]
PAYMENT_TYPES = ["card", "ACH", "check", "wire"]
SOURCES = ["web", "mobile_app", "branch", "automated"]
BORROWER_KEYS = ["credit_score", "employment", "annual_income", "years_employed"]

_BORROWER = "struct<credit_score:string,employment:string,annual_income:string,years_employed:string>"
_METHOD = "struct<type:string,details:struct<last_four:string,bank:string>>"
_META = "struct<source:string,user_agent:string>"


def _rule(field: str, rule: str, violated: Column) -> Column:
    return F.when(F.coalesce(violated, F.lit(False)), F.struct(F.lit(field).alias("field"),
                                                            F.lit(rule).alias("rule")))


def _required(field: str) -> Column:
    c = F.col(field)
    return _rule(field, "required", c.isNull() | (c == ""))


def _pattern(field: str, pattern: str, rule: str) -> Column:
    c = F.col(field)
    return _rule(field, rule, c.isNotNull() & (c != "") & ~c.rlike(pattern))


def _allowed(field: str, values: list[str]) -> Column:
    c = F.col(field)
    return _rule(field, "allowed_values", c.isNotNull() & (c != "") & ~c.isin(values))


def _object(text: Column, schema: str) -> Column:
    """The one strict JSON object that ``text`` is; NULL for any other text.

    An object after the text marks the end, so nothing can follow unseen.
    """
    def first(parsed: Column) -> Column:
        whole = (F.size(parsed) == 2) & (F.try_element_at(parsed, F.lit(2))["_end"] == "1")
        return F.when(whole, F.try_element_at(parsed, F.lit(1)))

    return once(F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')),
                            f"array<{schema[:-1]},_end:string>>", STRICT_JSON), first)


def _violations(df: DataFrame, table: str, record_id: str, rules: list[Column]) -> DataFrame:
    # An outer explode, because Spark would work out all rules again to leave out empty arrays. Rules that hold are left
    # out after it, because a filter of the array would keep the rules out of the generated code.
    return (df.select(F.lit(table).alias("table_name"), "source_file", "line_number",
                      F.col(record_id).alias("record_id"), F.explode_outer(F.array(*rules)).alias("v"))
            .where(F.col("v").isNotNull())
            .select("table_name", "source_file", "line_number", "record_id",
                    F.col("v.field").alias("field"), F.col("v.rule").alias("rule")))


def loan_record_violations(loans: DataFrame) -> DataFrame:
    """One row per loan record and violated rule."""
    loans = loans.withColumn("_borrower", _object(F.col("borrower_info"), _BORROWER))
    obj = F.col("_borrower")
    keys = F.json_object_keys(F.col("borrower_info"))
    rules = [
        _required("loan_id"), _pattern("loan_id", LOAN_ID, "format"),
        _required("customer_id"), _pattern("customer_id", CUSTOMER_ID, "format"),
        _required("product_type"), _allowed("product_type", PRODUCT_TYPES),
        _required("principal_amount"), _pattern("principal_amount", PLAIN_AMOUNT, "plain_amount"),
        _rule("principal_amount", "positive", F.col("principal_amount").rlike(PLAIN_AMOUNT)
              & (F.col("principal_amount").try_cast("double") <= 0)),
        _required("interest_rate"), _pattern("interest_rate", PLAIN_DECIMAL, "plain_decimal"),
        _rule("interest_rate", "range_0_100", F.col("interest_rate").rlike(PLAIN_DECIMAL)
              & ~F.coalesce(F.col("interest_rate").try_cast("double").between(0, 100), F.lit(False))),
        _required("term_months"), _pattern("term_months", PLAIN_INTEGER, "plain_integer"),
        _rule("term_months", "range_12_360", F.col("term_months").rlike(PLAIN_INTEGER)
              & ~F.coalesce(F.col("term_months").try_cast("int").between(12, 360), F.lit(False))),
        _required("origination_date"), _pattern("origination_date", ISO_DATE, "iso_date"),
        _rule("origination_date", "existing_date", F.col("origination_date").rlike(ISO_DATE)
              & F.try_to_date(F.col("origination_date"), "yyyy-MM-dd").isNull()),
        _required("origination_channel"), _allowed("origination_channel", CHANNELS),
        _required("status"), _allowed("status", STATUSES),
        _required("borrower_info"),
        _rule("borrower_info", "json_object", F.col("borrower_info").isNotNull()
              & (F.col("borrower_info") != "") & obj.isNull()),
        _rule("borrower_info", "known_keys", obj.isNotNull()
              & (F.size(F.array_except(keys, F.array(*[F.lit(k) for k in BORROWER_KEYS]))) > 0)),
        _rule("borrower_info.credit_score", "integer_300_850", obj.isNotNull()
              & ~F.coalesce(obj["credit_score"].rlike(PLAIN_INTEGER)
                            & obj["credit_score"].try_cast("int").between(300, 850), F.lit(False))),
        _rule("borrower_info.annual_income", "non_negative_number", obj.isNotNull()
              & ~F.coalesce(obj["annual_income"].rlike(PLAIN_DECIMAL), F.lit(False))),
        _rule("borrower_info.years_employed", "non_negative_integer", obj.isNotNull()
              & ~F.coalesce(obj["years_employed"].rlike(PLAIN_INTEGER), F.lit(False))),
    ]
    return _violations(loans, "loan_records", "loan_id", rules)


def payment_event_violations(payments: DataFrame) -> DataFrame:
    """One row per payment line and violated rule."""
    payments = (payments.withColumn("_method", _object(F.col("payment_method"), _METHOD))
                .withColumn("_meta", _object(F.col("metadata"), _META))
                .withColumn("_time", parse_utc_timestamp(F.col("timestamp"))))
    method, meta, ts, time = F.col("_method"), F.col("_meta"), F.col("timestamp"), F.col("_time")
    has_method = method.isNotNull()
    rules = [
        _required("payment_id"), _pattern("payment_id", PAYMENT_ID, "format"),
        _required("loan_id"), _pattern("loan_id", LOAN_ID, "format"),
        _required("amount"), _pattern("amount", PLAIN_AMOUNT, "plain_amount"),
        _rule("amount", "positive", F.col("amount").rlike(PLAIN_AMOUNT)
              & (F.col("amount").try_cast("double") <= 0)),
        _required("timestamp"),
        _rule("timestamp", "iso_8601", ts.isNotNull() & (ts != "") & time.isNull()),
        _rule("timestamp", "explicit_zone", ts.isNotNull() & time.isNotNull()
              & ~ts.rlike(ZONED_TIMESTAMP)),
        _required("payment_method"),
        _rule("payment_method", "json_object", F.col("payment_method").isNotNull() & ~has_method),
        _rule("payment_method.type", "allowed_values", has_method
              & ~F.coalesce(method["type"].isin(PAYMENT_TYPES), F.lit(False))),
        _rule("payment_method.details.last_four", "four_digits", has_method
              & F.coalesce(method["type"] != "check", F.lit(True))
              & ~F.coalesce(method["details"]["last_four"].rlike(r"^[0-9]{4}\z"), F.lit(False))),
        _rule("metadata", "json_object", F.col("metadata").isNotNull() & meta.isNull()),
        _rule("metadata.source", "allowed_values", meta.isNotNull()
              & ~F.coalesce(meta["source"].isin(SOURCES), F.lit(False))),
    ]
    return _violations(payments, "payment_events", "payment_id", rules)


def raw_schema_validation(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Every contract violation of the landed loan and payment records."""
    return loan_record_violations(loans).unionByName(payment_event_violations(payments))


def quarantined_records(violations: DataFrame) -> DataFrame:
    """One row per violating record with its sorted list of ``field:rule`` violations."""
    return (violations.groupBy("table_name", "source_file", "line_number", "record_id")
            .agg(F.array_sort(F.collect_set(F.concat_ws(":", "field", "rule"))).alias("violations")))
