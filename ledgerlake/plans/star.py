"""Star schema: loan, customer and date dimensions and the payment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import calendar_parts, date_key
from ledgerlake.operators.calendar import date_bounds as _date_bounds
from ledgerlake.operators.calendar import date_spine
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.joins import enrich_left
from ledgerlake.schemas import FCT_PAYMENT_COLUMNS, STG_LOAN_COLUMNS

BORROWER_ATTRIBUTES = ["credit_score", "employment", "annual_income", "years_employed"]


def dim_loans(stg_loans: DataFrame) -> DataFrame:
    """Loan dimension: every staged loan with its 13 columns."""
    return stg_loans.select(*STG_LOAN_COLUMNS)


def latest_loan_per_customer(stg_loans: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Per customer_id (NULL and empty text are customers too): the most recently originated loan.

    Ties on the date go to the smallest loan_id. Found with one partially
    combined aggregation, so a customer with very many loans costs no more
    shuffle than one with a single loan.
    """
    attributes = attributes or ["loan_id", "origination_date", "product_type", "status"]
    order = [(-F.unix_date("origination_date")).alias("neg_day"), F.col("loan_id")]
    keep = list(dict.fromkeys(["loan_id", *attributes]))
    out = first_per_key(stg_loans, "customer_id", order, keep)
    return out.select("customer_id", *attributes)


def dim_customers(stg_loans: DataFrame) -> DataFrame:
    """Customer dimension: borrower attributes of each customer's latest loan, copied whole."""
    return latest_loan_per_customer(stg_loans, BORROWER_ATTRIBUTES)


def date_bounds(stg_loans: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Earliest and latest of loan origination dates and payment UTC dates."""
    return _date_bounds((stg_loans, F.col("origination_date")),
                        (stg_payments, F.to_date(F.col("timestamp_utc"))))


def dim_dates(stg_loans: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Gap-free daily calendar over every origination and payment date."""
    return date_spine(date_bounds(stg_loans, stg_payments))


def with_payment_date_key(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.withColumn("payment_date_key", date_key(F.col("timestamp_utc")))


def payment_date_keys(stg_payments: DataFrame) -> DataFrame:
    """payment_id with the YYYYMMDD key of its UTC day."""
    return with_payment_date_key(stg_payments).select("payment_id", "payment_date_key")


def fct_payments(stg_payments: DataFrame, dim_loans_df: DataFrame) -> DataFrame:
    """Payment fact: each staged payment with its loan's customer and a UTC date key.

    Row count equals the staged payments: unknown, NULL, padded or re-cased
    loan ids get a NULL customer.
    """
    return enrich_left(with_payment_date_key(stg_payments), dim_loans_df, "loan_id", ["customer_id"]).select(*FCT_PAYMENT_COLUMNS)


def calendar_parts_of_loans(stg_loans: DataFrame) -> DataFrame:
    """Calendar parts of each staged loan's origination date."""
    return stg_loans.select("loan_id", "origination_date", *calendar_parts(F.col("origination_date")))


# ------------------------------------------------------- reference SQL (DuckDB)

def _with_star() -> str:
    from ledgerlake.plans.staging import STG_LOANS_SQL, STG_PAYMENTS_SQL
    return f"""WITH stg_loans AS ({STG_LOANS_SQL}),
stg_payments AS ({STG_PAYMENTS_SQL}),
dim_loans AS (SELECT * FROM stg_loans),
fct_payments AS (
  SELECT p.payment_id, p.loan_id, l.customer_id,
         CAST(year(p.timestamp_utc) * 10000 + month(p.timestamp_utc) * 100 + day(p.timestamp_utc) AS INTEGER)
           AS payment_date_key,
         p.amount, p.payment_method_type, p.payment_last_four, p.payment_bank, p.source, p.user_agent,
         p.timestamp_utc
  FROM stg_payments p LEFT JOIN dim_loans l ON p.loan_id = l.loan_id),
bounds AS (
  SELECT min(d) AS min_date, max(d) AS max_date FROM (
    SELECT origination_date AS d FROM stg_loans
    UNION ALL SELECT CAST(timestamp_utc AS DATE) FROM stg_payments)),
dim_dates AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week
  FROM (SELECT CAST(unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS DATE) AS d
        FROM bounds WHERE min_date IS NOT NULL))
"""


WITH_STAR_SQL = _with_star()

DIM_LOANS_SQL = WITH_STAR_SQL + "SELECT * FROM dim_loans"
FCT_PAYMENTS_SQL = WITH_STAR_SQL + "SELECT * FROM fct_payments"
DIM_DATES_SQL = WITH_STAR_SQL + "SELECT * FROM dim_dates"
DATE_BOUNDS_SQL = WITH_STAR_SQL + "SELECT min_date, max_date FROM bounds"
PAYMENT_DATE_KEYS_SQL = WITH_STAR_SQL + "SELECT payment_id, payment_date_key FROM fct_payments"
LATEST_LOAN_PER_CUSTOMER_SQL = WITH_STAR_SQL + """
SELECT customer_id, loan_id, origination_date, product_type, status FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY origination_date DESC, loan_id) AS rn
  FROM stg_loans) WHERE rn = 1"""
DIM_CUSTOMERS_SQL = WITH_STAR_SQL + """
SELECT customer_id, credit_score, employment, annual_income, years_employed FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY origination_date DESC, loan_id) AS rn
  FROM stg_loans) WHERE rn = 1"""
CALENDAR_PARTS_SQL = WITH_STAR_SQL + """
SELECT loan_id, origination_date,
       CAST(year(origination_date) * 10000 + month(origination_date) * 100 + day(origination_date) AS INTEGER)
         AS date_key,
       CAST(year(origination_date) AS INTEGER) AS year, CAST(quarter(origination_date) AS INTEGER) AS quarter,
       CAST(month(origination_date) AS INTEGER) AS month, CAST(day(origination_date) AS INTEGER) AS day,
       CAST(dayofweek(origination_date) AS INTEGER) AS day_of_week
FROM stg_loans"""
