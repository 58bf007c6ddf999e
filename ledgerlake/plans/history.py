"""The loan dimension with history, and payments beside the loan as it then was.

A loan's versions are its snapshot row and every later change that parses. They
are ordered by extract time, so neither late files nor files delivered twice
matter. A loan has at most one version for each extract of the source system,
which keeps the windows over its versions short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_wall_clock
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.plans.staging import POSITION, has_key
from ledgerlake.plans.upsert import parse_picks
from ledgerlake.schemas import STG_LOAN_COLUMNS

HISTORY_COLUMNS = [*STG_LOAN_COLUMNS, "version", "valid_from", "valid_to", "is_current"]


def loan_history(dim_loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each loan: its 13 columns, number and time of validity (UTC).

    Of several readable changes with one extract time the last in file order
    counts. A version equal to the one before it in all 13 columns is left out.
    The snapshot's version has no ``valid_from``, the last one no ``valid_to``.
    """
    readable = parse_picks(changes.where(has_key(F.col("loan_id")))).where(F.col("reject_reason").isNull())
    latest = first_per_key(readable, ["loan_id", "extracted_at"], [F.col(c) for c in POSITION],
                           STG_LOAN_COLUMNS[1:], largest=True)
    versions = (dim_loans.select(*STG_LOAN_COLUMNS).withColumn("extracted_at", F.lit(None).cast("timestamp"))
                .unionByName(latest))
    by_time = Window.partitionBy("loan_id").orderBy(F.col("extracted_at").asc_nulls_first())
    content = F.struct(*STG_LOAN_COLUMNS)
    changed = (versions.withColumn("_same", content.eqNullSafe(F.lag(content).over(by_time)))
               .where(~F.col("_same")))
    return (changed.withColumn("version", F.row_number().over(by_time))
            .withColumn("valid_from", utc_wall_clock(F.col("extracted_at")))
            .withColumn("valid_to", F.lead("valid_from").over(by_time))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*HISTORY_COLUMNS))


def unreadable_changes(changes: DataFrame) -> DataFrame:
    """Change rows that do not parse, repeated lines once, with their position and the first reason."""
    parsed = parse_picks(changes.where(has_key(F.col("loan_id"))))
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("loan_id", "extracted_at", *POSITION, "reject_reason").distinct())


def payment_loan_state(stg_payments: DataFrame, history: DataFrame) -> DataFrame:
    """Each payment with the version of its loan that was valid at the time of payment.

    A loan's versions travel as one array, so every payment meets one row and
    picks its version from it. A loan with very many payments is split over
    tasks by adaptive execution, since nothing needs its payments together.
    """
    fields = ["version", "valid_from", "valid_to", "customer_id", "product_type", "status"]
    versions = history.groupBy("loan_id").agg(F.collect_list(F.struct(*fields)).alias("_versions"))
    at = F.col("timestamp_utc")
    valid = F.filter("_versions", lambda v: at.isNotNull() & (v["valid_from"].isNull() | (v["valid_from"] <= at))
                     & (v["valid_to"].isNull() | (at < v["valid_to"])))
    return (stg_payments.select("payment_id", "loan_id", "amount", "timestamp_utc")
            .join(versions, "loan_id", "left").withColumn("_state", F.get(valid, F.lit(0)))
            .select("payment_id", "loan_id", "amount", "timestamp_utc",
                    *[F.col("_state")[c].alias(c) for c in ("version", "customer_id", "product_type", "status")]))


# ------------------------------------------------------- reference SQL (DuckDB)

def _loan_history_sql() -> str:
    from ledgerlake.plans.staging import STG_LOANS_SQL, _tagged_loans_sql
    columns = ", ".join(STG_LOAN_COLUMNS)
    parsed = _tagged_loans_sql("loan_changes", " extracted_at,")
    return f"""
WITH base AS ({STG_LOANS_SQL}),
readable AS (
  SELECT loan_id, customer_id, p_product AS product_type, p_principal AS principal_amount, p_rate AS interest_rate,
         p_term AS term_months, p_date AS origination_date, origination_channel, status,
         p_credit_score AS credit_score, p_employment AS employment, p_annual_income AS annual_income,
         p_years_employed AS years_employed, extracted_at, source_file, line_number
  FROM ({parsed}) t
  WHERE loan_id IS NOT NULL AND loan_id <> '' AND p_principal IS NOT NULL AND p_date IS NOT NULL
    AND product_type IS NOT NULL AND json_ok AND p_rate IS NOT NULL AND p_term IS NOT NULL AND fields_ok
  QUALIFY row_number() OVER (PARTITION BY loan_id, extracted_at ORDER BY source_file DESC, line_number DESC) = 1),
versions AS (
  SELECT {columns}, CAST(NULL AS TIMESTAMP) AS valid_from FROM base
  UNION ALL SELECT {columns}, extracted_at AT TIME ZONE 'UTC' FROM readable),
compared AS (
  SELECT *, row({columns}) IS NOT DISTINCT FROM lag(row({columns})) OVER w AS same
  FROM versions WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST))
SELECT {columns}, CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM compared WHERE NOT same WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from NULLS FIRST)"""


LOAN_HISTORY_SQL = _loan_history_sql()
