"""Data-quality checks on the staged and fact tables.

Each check is a verdict on aggregate metrics. On its own it is a one-row
DataFrame (``passed`` first, then the metrics). ``quality_report``
evaluates all thirteen checks with three scans in total, one per table, and
returns one row per check. A failed check never stops anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.rates import percent

VALID_PRODUCT_TYPES = ["personal", "auto", "mortgage", "student"]
LOAN_ROW_BOUNDS = (1_000, 50_000)
PAYMENT_ROW_BOUNDS = (10_000, 500_000)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


# ---------------------------------------------------------------- metric columns

def _loan_metrics(valid_types: Sequence[str]) -> list[Column]:
    bad = F.col("product_type").isNull() | ~F.col("product_type").isin(list(valid_types))
    return [
        _count_if(F.col("loan_id").isNull()).alias("loan_null_count"),
        F.count(F.lit(1)).alias("loan_rows"),
        F.count_distinct("loan_id").alias("loan_distinct"),
        _count_if(F.col("principal_amount") <= 0).alias("non_positive_principal"),
        _count_if((F.col("interest_rate") < 0) | (F.col("interest_rate") > 100)).alias("rate_out_of_range"),
        F.array_sort(F.collect_set(F.when(bad, F.col("product_type")))).alias("bad_types"),
        _count_if(F.col("product_type").isNull()).alias("null_types"),
        F.max("origination_date").alias("loan_newest"),
    ]


def _payment_metrics() -> list[Column]:
    return [
        _count_if(F.col("payment_id").isNull()).alias("payment_null_count"),
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("payment_id").alias("payment_distinct"),
        _count_if(F.col("amount") <= 0).alias("non_positive_amount"),
        F.max("timestamp_utc").alias("payment_newest"),
    ]


def _referential_metrics(fct: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Orphan and total fact rows, with payments pre-counted per loan id before the join.

    Only loan_id is read, so the staged payments (same rows and ids as the
    fact) can stand in for the fact.
    """
    per_loan = fct.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n"))
    known = dim_loans.select("loan_id").distinct().withColumn("_known", F.lit(True))
    j = per_loan.join(known, "loan_id", "left")
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("orphan_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_payments"))


def _invalid_types_text(bad_types: Column, null_types: Column) -> Column:
    quoted = F.transform(bad_types, lambda x: F.concat(F.lit('"'), x, F.lit('"')))
    listed = F.when(null_types > 0, F.concat(F.array(F.lit("null")), quoted)).otherwise(quoted)
    return F.when(F.size(listed) == 0, F.lit("none")).otherwise(F.array_join(listed, ", "))


# ------------------------------------------------------------------ checks

@dataclass(frozen=True)
class Check:
    """A verdict on a table and what it is based on, in terms of the table's metrics."""

    name: str
    table: str
    severity: str
    description: str
    passed: Column
    metrics: dict[str, Column]


def _loan_checks(valid_types: Sequence[str] = VALID_PRODUCT_TYPES,
                 bounds: tuple[int, int] = LOAN_ROW_BOUNDS) -> list[Check]:
    c = F.col
    invalid_count = (F.size(c("bad_types")) + F.when(c("null_types") > 0, 1).otherwise(0)).cast("long")
    return [
        Check("stg_loans_no_null_ids", "stg_loans", "ERROR", "No loan_id in stg_loans is NULL.",
              c("loan_null_count") == 0, {"null_count": c("loan_null_count")}),
        Check("stg_loans_unique_ids", "stg_loans", "ERROR", "Each loan_id occurs once in stg_loans.",
              c("loan_rows") == c("loan_distinct"), {"total": c("loan_rows"), "distinct": c("loan_distinct")}),
        Check("stg_loans_positive_principal", "stg_loans", "ERROR", "Every principal_amount in stg_loans is above zero.",
              c("non_positive_principal") == 0, {"non_positive_count": c("non_positive_principal")}),
        Check("stg_loans_valid_interest_rate", "stg_loans", "ERROR",
              "Every interest_rate in stg_loans lies between 0 and 100.",
              c("rate_out_of_range") == 0, {"out_of_range_count": c("rate_out_of_range")}),
        Check("stg_loans_valid_product_type", "stg_loans", "ERROR",
              "Every product_type in stg_loans is " + ", ".join(valid_types) + ".", invalid_count == 0,
              {"invalid_count": invalid_count, "invalid_types": _invalid_types_text(c("bad_types"), c("null_types"))}),
        Check("stg_loans_freshness", "stg_loans", "WARN", "stg_loans has rows; its newest origination date is reported.",
              c("loan_rows") > 0, {"newest_record": c("loan_newest"), "row_count": c("loan_rows")}),
        Check("stg_loans_row_count", "stg_loans", "ERROR", f"stg_loans holds between {bounds[0]} and {bounds[1]} rows.",
              c("loan_rows").between(*bounds), {"row_count": c("loan_rows")}),
    ]


def _payment_checks(bounds: tuple[int, int] = PAYMENT_ROW_BOUNDS) -> list[Check]:
    c = F.col
    return [
        Check("stg_payments_no_null_ids", "stg_payments", "ERROR", "No payment_id in stg_payments is NULL.",
              c("payment_null_count") == 0, {"null_count": c("payment_null_count")}),
        Check("stg_payments_unique_ids", "stg_payments", "ERROR", "Each payment_id occurs once in stg_payments.",
              c("payment_rows") == c("payment_distinct"), {"total": c("payment_rows"), "distinct": c("payment_distinct")}),
        Check("stg_payments_positive_amount", "stg_payments", "ERROR", "Every amount in stg_payments is above zero.",
              c("non_positive_amount") == 0, {"non_positive_count": c("non_positive_amount")}),
        Check("stg_payments_freshness", "stg_payments", "WARN", "stg_payments has rows; its newest payment time is reported.",
              c("payment_rows") > 0, {"newest_record": c("payment_newest"), "row_count": c("payment_rows")}),
        Check("stg_payments_row_count", "stg_payments", "ERROR",
              f"stg_payments holds between {bounds[0]} and {bounds[1]} rows.",
              c("payment_rows").between(*bounds), {"row_count": c("payment_rows")}),
    ]


def _referential_checks() -> list[Check]:
    c = F.col
    orphan_pct = percent(c("orphan_count"), F.greatest(c("total_payments"), F.lit(1)), half_even=True)
    return [Check("fct_payments_referential_integrity", "fct_payments", "WARN",
                  "Reports payment facts whose loan_id matches no staged loan.", F.lit(True),
                  {"orphan_count": c("orphan_count"), "total_payments": c("total_payments"), "orphan_pct": orphan_pct})]


def _verdict(metrics: DataFrame, checks: list[Check], name: str) -> DataFrame:
    """One check on its own: ``passed``, then its metrics. Metrics of other checks are not computed."""
    check = next(x for x in checks if x.name == name)
    return metrics.select(check.passed.alias("passed"), *[value.alias(key) for key, value in check.metrics.items()])


def loan_check(stg_loans: DataFrame, name: str, valid_types: Sequence[str] = VALID_PRODUCT_TYPES,
               bounds: tuple[int, int] = LOAN_ROW_BOUNDS) -> DataFrame:
    """One of the checks on staged loans, by its name."""
    return _verdict(stg_loans.agg(*_loan_metrics(valid_types)), _loan_checks(valid_types, bounds), name)


def payment_check(stg_payments: DataFrame, name: str, bounds: tuple[int, int] = PAYMENT_ROW_BOUNDS) -> DataFrame:
    """One of the checks on staged payments, by its name."""
    return _verdict(stg_payments.agg(*_payment_metrics()), _payment_checks(bounds), name)


def fct_payments_referential_integrity(fct: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Orphan payment facts (no loan of equal id; NULL ids count). Reports only: always passes."""
    return _verdict(_referential_metrics(fct, dim_loans), _referential_checks(), "fct_payments_referential_integrity")


# ----------------------------------------------------------------- the full report

def _report_rows(metrics: DataFrame, checks: list[Check]) -> DataFrame:
    def shown(check: Check) -> Column:
        pairs = [F.concat(F.lit(f"{key}="), F.coalesce(value.cast("string"), F.lit("null")))
                 for key, value in check.metrics.items()]
        return F.concat_ws(", ", *pairs)

    return metrics.select(F.inline(F.array(*[
        F.struct(F.lit(x.name).alias("check_name"), F.lit(x.table).alias("table_name"), F.lit(x.severity).alias("severity"),
                 x.passed.alias("passed"), F.lit(x.description).alias("description"), shown(x).alias("metrics"))
        for x in checks])))


def quality_report(stg_loans: DataFrame, stg_payments: DataFrame, fct: DataFrame,
                   dim_loans: DataFrame,
                   valid_types: Sequence[str] = VALID_PRODUCT_TYPES,
                   loan_bounds: tuple[int, int] = LOAN_ROW_BOUNDS,
                   payment_bounds: tuple[int, int] = PAYMENT_ROW_BOUNDS) -> DataFrame:
    """All thirteen verdicts as one table: check, table, severity, passed, description, metrics.

    One aggregate per table computes every metric of that table; each
    one-row result is unpivoted into its checks and the three sets are
    concatenated.
    """
    return (_report_rows(stg_loans.agg(*_loan_metrics(valid_types)), _loan_checks(valid_types, loan_bounds))
            .unionByName(_report_rows(stg_payments.agg(*_payment_metrics()), _payment_checks(payment_bounds)))
            .unionByName(_report_rows(_referential_metrics(fct, dim_loans), _referential_checks())))


# ------------------------------------------------------- reference SQL (DuckDB)

def _star() -> str:
    from ledgerlake.plans.star import WITH_STAR_SQL
    return WITH_STAR_SQL


STG_LOANS_NO_NULL_IDS_SQL = _star() + """
SELECT count(*) FILTER (WHERE loan_id IS NULL) = 0 AS passed,
       count(*) FILTER (WHERE loan_id IS NULL) AS null_count FROM stg_loans"""
STG_LOANS_UNIQUE_IDS_SQL = _star() + """
SELECT count(*) = count(DISTINCT loan_id) AS passed, count(*) AS total, count(DISTINCT loan_id) AS "distinct"
FROM stg_loans"""
STG_LOANS_POSITIVE_PRINCIPAL_SQL = _star() + """
SELECT count(*) FILTER (WHERE principal_amount <= 0) = 0 AS passed,
       count(*) FILTER (WHERE principal_amount <= 0) AS non_positive_count FROM stg_loans"""
STG_LOANS_VALID_INTEREST_RATE_SQL = _star() + """
SELECT count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 100) = 0 AS passed,
       count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 100) AS out_of_range_count FROM stg_loans"""
STG_LOANS_VALID_PRODUCT_TYPE_SQL = _star() + """
SELECT count(*) = 0 AS passed, count(*) AS invalid_count,
       coalesce(string_agg(CASE WHEN t IS NULL THEN 'null' ELSE '"' || t || '"' END, ', '
                           ORDER BY t NULLS FIRST), 'none') AS invalid_types
FROM (SELECT DISTINCT product_type AS t FROM stg_loans
      WHERE product_type IS NULL OR product_type NOT IN ('personal', 'auto', 'mortgage', 'student'))"""
STG_LOANS_FRESHNESS_SQL = _star() + """
SELECT count(*) > 0 AS passed, max(origination_date) AS newest_record, count(*) AS row_count FROM stg_loans"""
STG_LOANS_ROW_COUNT_SQL = _star() + """
SELECT count(*) BETWEEN 1000 AND 50000 AS passed, count(*) AS row_count FROM stg_loans"""
STG_PAYMENTS_NO_NULL_IDS_SQL = _star() + """
SELECT count(*) FILTER (WHERE payment_id IS NULL) = 0 AS passed,
       count(*) FILTER (WHERE payment_id IS NULL) AS null_count FROM stg_payments"""
STG_PAYMENTS_UNIQUE_IDS_SQL = _star() + """
SELECT count(*) = count(DISTINCT payment_id) AS passed, count(*) AS total,
       count(DISTINCT payment_id) AS "distinct" FROM stg_payments"""
STG_PAYMENTS_POSITIVE_AMOUNT_SQL = _star() + """
SELECT count(*) FILTER (WHERE amount <= 0) = 0 AS passed,
       count(*) FILTER (WHERE amount <= 0) AS non_positive_count FROM stg_payments"""
STG_PAYMENTS_FRESHNESS_SQL = _star() + """
SELECT count(*) > 0 AS passed, max(timestamp_utc) AS newest_record, count(*) AS row_count FROM stg_payments"""
STG_PAYMENTS_ROW_COUNT_SQL = _star() + """
SELECT count(*) BETWEEN 10000 AND 500000 AS passed, count(*) AS row_count FROM stg_payments"""
FCT_PAYMENTS_REFERENTIAL_INTEGRITY_SQL = _star() + """
SELECT true AS passed, orphan_count, total_payments,
       round_even(orphan_count / greatest(total_payments, 1) * 100, 2) AS orphan_pct
FROM (SELECT count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_loans l WHERE l.loan_id = f.loan_id))
               AS orphan_count,
             count(*) AS total_payments FROM fct_payments f)"""
