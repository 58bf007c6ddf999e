"""Business reports over the star schema and the raw feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import date_key, is_after_maturity, landing_date, maturity, parse_utc_timestamp
from ledgerlake.operators.joins import find_orphans, keys_not_in


def orphan_payments(fct: DataFrame) -> DataFrame:
    """Payment facts that resolve to no customer (unknown or NULL loan, or a loan without customer)."""
    return fct.where(F.col("customer_id").isNull())


def payments_without_loan(fct: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Payment facts with no loan of equal id in the loan dimension (NULL ids included)."""
    return find_orphans(fct, dim_loans, "loan_id").select(
        "payment_id", "loan_id", "amount", "timestamp_utc")


def fact_date_keys_not_in_calendar(fct: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Fact date keys ``NOT IN`` the calendar (SQL semantics); empty when the calendar is complete."""
    return keys_not_in(fct.select("payment_id", "payment_date_key"), dim_dates,
                       "payment_date_key", "date_key")


def fact_loan_ids_not_in_dim(fct: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Fact loan ids ``NOT IN`` the loan dimension (SQL semantics)."""
    return keys_not_in(fct.select("payment_id", "loan_id"), dim_loans, "loan_id", "loan_id")


def source_freshness(dim_loans: DataFrame, fct: DataFrame) -> DataFrame:
    """Two rows, ``loans`` and ``payments``, with the newest date seen in each."""
    loans = dim_loans.agg(F.max("origination_date").alias("newest")).select(
        F.lit("loans").alias("source"), "newest")
    pays = fct.agg(F.max(F.to_date("timestamp_utc")).alias("newest")).select(
        F.lit("payments").alias("source"), "newest")
    return loans.unionByName(pays)


def freshness_by_age(dim_loans: DataFrame, fct: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Newest date of each source and its age in days at ``as_of`` (negative when later)."""
    as_of_col = F.lit(str(as_of)).cast("date")
    return source_freshness(dim_loans, fct).withColumn(
        "age_days", F.datediff(as_of_col, F.col("newest")).cast("int"))


def payment_coverage(fct: DataFrame) -> DataFrame:
    """Payment count with the earliest and latest payment time."""
    return fct.agg(F.count(F.lit(1)).alias("payment_count"),
                   F.min("timestamp_utc").alias("first_payment"),
                   F.max("timestamp_utc").alias("last_payment"))


def loans_by_product(stg_loans: DataFrame) -> DataFrame:
    """Staged loan count and summed principal by normalized product type."""
    return stg_loans.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("principal_amount").alias("total_principal"))


def payments_by_month_and_product(payments: DataFrame, dim_loans: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Monthly payment count and amount by loan product, through the star schema.

    Payments are first summed per (loan, date key), which removes the skew of
    a loan with very many payments before the joins.
    """
    per_loan_day = (payments.where(F.col("timestamp_utc").isNotNull())
                    .groupBy("loan_id", date_key(F.col("timestamp_utc")).alias("payment_date_key"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
                         F.count("amount").alias("n_amt")))
    j = (per_loan_day.join(dim_loans.select("loan_id", "product_type"), "loan_id")
         .join(dim_dates.select(F.col("date_key").alias("payment_date_key"), "year", "month"),
               "payment_date_key"))
    out = j.groupBy("year", "month", "product_type").agg(
        F.sum("n").cast("long").alias("payment_count"),
        F.sum("amt").alias("total_amount"), F.sum("n_amt").alias("_n_amt"))
    return out.select("year", "month", "product_type", "payment_count",
                      F.when(F.col("_n_amt") > 0, F.col("total_amount")).alias("total_amount"))


def customer_payment_totals(payments: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Per customer: payment count, summed amount and first and last payment time.

    Payments are summed per loan first (partially combined on the map side),
    so the join to the loans sees one row per loan however many payments a
    loan has; the per-customer totals then combine the loan totals.
    """
    per_loan = payments.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"), F.count("amount").alias("n_amt"),
        F.min("timestamp_utc").alias("first"), F.max("timestamp_utc").alias("last"))
    j = per_loan.join(dim_loans.where(F.col("customer_id").isNotNull())
                      .select("loan_id", "customer_id"), "loan_id")
    out = j.groupBy("customer_id").agg(
        F.sum("n").cast("long").alias("payment_count"), F.sum("amt").alias("total_amount"),
        F.sum("n_amt").alias("_n_amt"), F.min("first").alias("first_payment"),
        F.max("last").alias("last_payment"))
    return out.select("customer_id", "payment_count",
                      F.when(F.col("_n_amt") > 0, F.col("total_amount")).alias("total_amount"),
                      "first_payment", "last_payment")


def payments_outside_loan_term(payments: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Payments dated before their loan's origination or after its maturity.

    Maturity is the origination date plus term_months calendar months, the day
    clamped to the end of a shorter month. The customer is the loan's.
    """
    loans = dim_loans.where(F.col("term_months").isNotNull()).select(
        "loan_id", "customer_id", "origination_date", "term_months",
        maturity(F.col("origination_date"), F.col("term_months")).alias("maturity_date"))
    p = (payments.where(F.col("timestamp_utc").isNotNull())
         .select("payment_id", "loan_id", F.to_date("timestamp_utc").alias("payment_date"))
         .join(loans, "loan_id"))
    position = (F.when(F.col("payment_date") < F.col("origination_date"), "before_origination")
                .when(is_after_maturity(F.col("payment_date"), F.col("origination_date"), F.col("term_months")),
                      "after_maturity"))
    return (p.withColumn("position", position).where(F.col("position").isNotNull())
            .select("payment_id", "loan_id", "customer_id", "payment_date", "origination_date",
                    "maturity_date", "position"))


def late_payment_arrivals(raw_payments: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Raw payment lines that landed more than ``max_delay_days`` after the payment's UTC date."""
    ts = parse_utc_timestamp(F.col("timestamp"))
    # A line whose time can't be read has no delay either.
    out = (raw_payments.select("payment_id", "source_file", "line_number",
                               ts.alias("timestamp_utc"),
                               landing_date(F.col("source_file")).alias("landing_date"))
           .withColumn("days_late", F.datediff("landing_date", F.to_date("timestamp_utc")).cast("int")))
    return out.where(F.col("days_late") > max_delay_days)


def approx_distinct_payment_ids(raw_payments: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct non-NULL payment ids.

    The sketch is a few kilobytes per task whatever the feed size; ``rsd`` is
    its relative standard deviation (0.5% keeps the estimate well inside 2%).
    """
    return (raw_payments.agg(F.count(F.lit(1)).alias("total_rows"),
                             F.approx_count_distinct("payment_id", rsd).cast("double")
                             .alias("approx_distinct_ids"))
            .withColumn("approx_duplicate_share",
                        F.when(F.col("total_rows") > 0,
                               1.0 - F.col("approx_distinct_ids") / F.col("total_rows"))
                        .otherwise(F.lit(0.0))))


def reject_summary(loan_rejects: DataFrame, payment_rejects: DataFrame) -> DataFrame:
    """Rejected raw rows per staging step and reason; reasons that never occur have no row."""
    loans = loan_rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows")) \
        .select(F.lit("stg_loans").alias("table_name"), "reject_reason", "rejected_rows")
    pays = payment_rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows")) \
        .select(F.lit("stg_payments").alias("table_name"), "reject_reason", "rejected_rows")
    return loans.unionByName(pays)


# ------------------------------------------------------- reference SQL (DuckDB)

def _star() -> str:
    from ledgerlake.plans.star import WITH_STAR_SQL
    return WITH_STAR_SQL


ORPHAN_PAYMENTS_SQL = _star() + "SELECT * FROM fct_payments WHERE customer_id IS NULL"
PAYMENTS_WITHOUT_LOAN_SQL = _star() + """
SELECT payment_id, loan_id, amount, timestamp_utc FROM fct_payments f
WHERE NOT EXISTS (SELECT 1 FROM dim_loans l WHERE l.loan_id = f.loan_id)"""
FACT_DATE_KEYS_NOT_IN_CALENDAR_SQL = _star() + """
SELECT payment_id, payment_date_key FROM fct_payments
WHERE payment_date_key NOT IN (SELECT date_key FROM dim_dates)"""
FACT_LOAN_IDS_NOT_IN_DIM_SQL = _star() + """
SELECT payment_id, loan_id FROM fct_payments WHERE loan_id NOT IN (SELECT loan_id FROM dim_loans)"""
SOURCE_FRESHNESS_SQL = _star() + """
SELECT 'loans' AS source, max(origination_date) AS newest FROM dim_loans
UNION ALL SELECT 'payments', CAST(max(timestamp_utc) AS DATE) FROM fct_payments"""
PAYMENT_COVERAGE_SQL = _star() + """
SELECT count(*) AS payment_count, min(timestamp_utc) AS first_payment, max(timestamp_utc) AS last_payment
FROM fct_payments"""
LOANS_BY_PRODUCT_SQL = _star() + """
SELECT product_type, count(*) AS loan_count, sum(principal_amount) AS total_principal
FROM stg_loans GROUP BY product_type"""
PAYMENTS_BY_MONTH_AND_PRODUCT_SQL = _star() + """
SELECT d.year, d.month, l.product_type, count(*) AS payment_count, sum(f.amount) AS total_amount
FROM fct_payments f JOIN dim_loans l ON f.loan_id = l.loan_id
JOIN dim_dates d ON f.payment_date_key = d.date_key
GROUP BY 1, 2, 3"""
CUSTOMER_PAYMENT_TOTALS_SQL = _star() + """
SELECT customer_id, count(*) AS payment_count, sum(amount) AS total_amount,
       min(timestamp_utc) AS first_payment, max(timestamp_utc) AS last_payment
FROM fct_payments WHERE customer_id IS NOT NULL GROUP BY customer_id"""
PAYMENTS_OUTSIDE_LOAN_TERM_SQL = _star() + """
SELECT payment_id, loan_id, customer_id, payment_date, origination_date, maturity_date, position FROM (
  SELECT f.payment_id, f.loan_id, f.customer_id, CAST(f.timestamp_utc AS DATE) AS payment_date,
         l.origination_date, CAST(l.origination_date + to_months(l.term_months) AS DATE) AS maturity_date,
         CASE WHEN CAST(f.timestamp_utc AS DATE) < l.origination_date THEN 'before_origination'
              WHEN CAST(f.timestamp_utc AS DATE) > CAST(l.origination_date + to_months(l.term_months) AS DATE)
              THEN 'after_maturity' END AS position
  FROM fct_payments f JOIN dim_loans l ON f.loan_id = l.loan_id
  WHERE f.timestamp_utc IS NOT NULL AND l.term_months IS NOT NULL)
WHERE position IS NOT NULL"""


def _late_payment_arrivals_sql() -> str:
    from ledgerlake.plans.staging import TAGGED_PAYMENTS_SQL
    return f"""
SELECT payment_id, source_file, line_number, timestamp_utc, landing_date, days_late FROM (
  SELECT payment_id, source_file, line_number, timestamp_utc,
         TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS landing_date,
         CAST(date_diff('day', CAST(timestamp_utc AS DATE),
              TRY_CAST(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE))
              AS INTEGER) AS days_late
  FROM ({TAGGED_PAYMENTS_SQL}) t WHERE timestamp_utc IS NOT NULL)
WHERE days_late > 7"""


LATE_PAYMENT_ARRIVALS_SQL = _late_payment_arrivals_sql()
