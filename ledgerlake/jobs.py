"""Runnable jobs over a directory of landed tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
landed Parquet tables ``loan_records``, ``loan_changes`` and
``payment_events`` (and, for the payment schedule, ``serviced_loans`` and
``serviced_payments``), and returns a lazy DataFrame (or, for the full refresh,
the summary of what it wrote). The jobs compose the library's plans; the
plans themselves take DataFrames and can be used on any source.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import landing_date, parse_origination_date, parse_utc_timestamp
from ledgerlake.functions.json import (
    borrower_columns,
    borrower_valid,
    flatten_metadata,
    flatten_payment_method,
    parse_borrower,
    repair_json as repair_json_col,
)
from ledgerlake.functions.text import clean_money as clean_money_col
from ledgerlake.functions.text import normalize_category as normalize_category_col
from ledgerlake.functions.text import parse_int, parse_number
from ledgerlake.plans import (delinquency, forecast, history, instalments, orphans, profile, quality, reports, staging,
                              star, warehouse)
from ledgerlake.plans.quality_history import quality_history as payment_check_history
from ledgerlake.sources.raw import (read_loan_changes, read_loan_records, read_payment_events, read_serviced_loans,
                                    read_serviced_payments)
from ledgerlake.sources.store import TableStore, new_run_id, shared_work_dir


# ------------------------------------------------------------------ shared inputs

def _loans(spark: SparkSession, d: str) -> DataFrame:
    return read_loan_records(spark, d)


def _payments(spark: SparkSession, d: str) -> DataFrame:
    return read_payment_events(spark, d)


def _stg_loans(spark, d):
    return staging.stg_loans(_loans(spark, d))


def _stg_payments(spark, d):
    return staging.stg_payments(_payments(spark, d))


def _dim_loans(spark, d):
    return star.dim_loans(_stg_loans(spark, d))


def _fct(spark, d):
    return star.fct_payments(_stg_payments(spark, d), _dim_loans(spark, d))


# Queries that use only payment_id, loan_id, amount and timestamp_utc of the
# fact read the staged payments instead: the same rows and values, without
# the join that adds customer_id.


# ------------------------------------------------------------------- raw landing

def ingest_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loans(spark, tables_dir)


def ingest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _payments(spark, tables_dir)


# ---------------------------------------------------------------- column cleaning

def clean_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loans(spark, tables_dir).select(
        "source_file", "line_number", F.col("principal_amount").alias("principal_text"),
        clean_money_col(F.col("principal_amount")).alias("principal_amount"))


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loans(spark, tables_dir).select(
        "source_file", "line_number", F.col("origination_date").alias("date_text"),
        parse_origination_date(F.col("origination_date")).alias("origination_date"))


def repair_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    repaired = repair_json_col(F.col("borrower_info"))
    return _loans(spark, tables_dir).select(
        "source_file", "line_number", repaired.alias("repaired"),
        borrower_valid(parse_borrower(repaired)).alias("valid"))


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loans(spark, tables_dir).select(
        "source_file", "line_number", F.col("product_type").alias("product_type_raw"),
        normalize_category_col(F.col("product_type")).alias("product_type"))


def extract_borrower_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _loans(spark, tables_dir).select(
        "source_file", "line_number", parse_borrower(repair_json_col(F.col("borrower_info"))).alias("p"))
    b = borrower_columns(F.col("p"))
    return parsed.where(borrower_valid(F.col("p"))).select(
        "source_file", "line_number", *[b[k].alias(k) for k in b])


def cast_loan_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loans(spark, tables_dir).select(
        "source_file", "line_number",
        parse_number(F.col("interest_rate")).alias("interest_rate"),
        parse_int(F.col("term_months")).alias("term_months"))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = parse_utc_timestamp(F.col("timestamp"))
    return _payments(spark, tables_dir).select(
        "payment_id", "source_file", "line_number", F.col("timestamp").alias("timestamp_text"),
        ts.alias("timestamp_utc"), (F.col("timestamp").isNull() | ts.isNotNull()).alias("parsed"))


def flatten_payment_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = {**flatten_payment_method(F.col("payment_method")), **flatten_metadata(F.col("metadata"))}
    return _payments(spark, tables_dir).select(
        "payment_id", "source_file", "line_number", *[c.alias(n) for n, c in cols.items()])


def payment_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.payment_date_keys(_stg_payments(spark, tables_dir))


def calendar_parts_of_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.calendar_parts_of_loans(_stg_loans(spark, tables_dir))


# ----------------------------------------------------------------------- staging

def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.drop_missing_keys(_loans(spark, tables_dir))


def first_seen_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.first_seen_loans(_loans(spark, tables_dir))


def stg_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_loans(spark, tables_dir)


def loan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.loan_rejects(_loans(spark, tables_dir))


def conflicting_loan_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.conflicting_loan_duplicates(_loans(spark, tables_dir))


def earliest_payment_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.earliest_payment_per_id(_payments(spark, tables_dir))


def stg_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_payments(spark, tables_dir)


def payment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.payment_rejects(_payments(spark, tables_dir))


def conflicting_payment_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.conflicting_payment_duplicates(_payments(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reject_summary(staging.loan_rejects(_loans(spark, tables_dir)),
                                  staging.payment_rejects(_payments(spark, tables_dir)))


# ------------------------------------------------------------------- star schema

def dim_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_loans(spark, tables_dir)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customers(_stg_loans(spark, tables_dir))


def latest_loan_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.latest_loan_per_customer(_stg_loans(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.date_bounds(_stg_loans(spark, tables_dir), _stg_payments(spark, tables_dir))


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_dates(_stg_loans(spark, tables_dir), _stg_payments(spark, tables_dir))


def fct_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fct(spark, tables_dir)


# ------------------------------------------------------------------- delinquency

def eligible_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.eligible_loans(_dim_loans(spark, tables_dir))


def eligible_loan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.eligible_loan_payments(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def payment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous payment and day gap of every eligible payment."""
    return delinquency.payment_gaps(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def loan_delinquency_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.loan_delinquency_flags(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def rpt_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.rpt_delinquency(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def delinquency_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.delinquency_rate_by_channel(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def delinquency_by_origination_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.delinquency_by_origination_year(_stg_payments(spark, tables_dir),
                                                       _dim_loans(spark, tables_dir))


def approx_payment_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency.approx_payment_gap_quantiles(_stg_payments(spark, tables_dir),
                                                    _dim_loans(spark, tables_dir))


# ----------------------------------------------------------------------- reports

def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_payments(_fct(spark, tables_dir))


def payments_without_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payments_without_loan(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def fact_date_keys_not_in_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fact_date_keys_not_in_calendar(star.with_payment_date_key(_stg_payments(spark, tables_dir)), dim_dates(spark, tables_dir))


def fact_loan_ids_not_in_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fact_loan_ids_not_in_dim(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.source_freshness(_dim_loans(spark, tables_dir), _stg_payments(spark, tables_dir))


def latest_landing_date(spark: SparkSession, tables_dir: str) -> _dt.date | None:
    """The newest ``dt=`` landing day among the payment files."""
    row = _payments(spark, tables_dir).agg(F.max(landing_date(F.col("source_file"))).alias("d")).first()
    return row["d"]


def freshness_by_age(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Source ages at ``as_of``; by default at the day the newest payment file landed."""
    if as_of is None:
        as_of = latest_landing_date(spark, tables_dir)
    return reports.freshness_by_age(_dim_loans(spark, tables_dir), _stg_payments(spark, tables_dir), as_of)


def payment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_coverage(_stg_payments(spark, tables_dir))


def loans_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loans_by_product(_stg_loans(spark, tables_dir))


def payments_by_month_and_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payments_by_month_and_product(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir),
                                                 dim_dates(spark, tables_dir))


def customer_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_payment_totals(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def payments_outside_loan_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payments_outside_loan_term(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def late_payment_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_payment_arrivals(_payments(spark, tables_dir))


def approx_distinct_payment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_payment_ids(_payments(spark, tables_dir))


# ----------------------------------------------------------------------- quality

def _check(name: str):
    """The job that runs one check on the staged loans or payments."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        if name.startswith("stg_loans"):
            return quality.loan_check(_stg_loans(spark, tables_dir), name)
        return quality.payment_check(_stg_payments(spark, tables_dir), name)
    return job


stg_loans_no_null_ids = _check("stg_loans_no_null_ids")
stg_loans_unique_ids = _check("stg_loans_unique_ids")
stg_loans_positive_principal = _check("stg_loans_positive_principal")
stg_loans_valid_interest_rate = _check("stg_loans_valid_interest_rate")
stg_loans_valid_product_type = _check("stg_loans_valid_product_type")
stg_loans_freshness = _check("stg_loans_freshness")
stg_loans_row_count = _check("stg_loans_row_count")
stg_payments_no_null_ids = _check("stg_payments_no_null_ids")
stg_payments_unique_ids = _check("stg_payments_unique_ids")
stg_payments_positive_amount = _check("stg_payments_positive_amount")
stg_payments_freshness = _check("stg_payments_freshness")
stg_payments_row_count = _check("stg_payments_row_count")


def fct_payments_referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fct_payments_referential_integrity(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_l, stg_p = _stg_loans(spark, tables_dir), _stg_payments(spark, tables_dir)
    dim_l = star.dim_loans(stg_l)
    return quality.quality_report(stg_l, stg_p, star.fct_payments(stg_p, dim_l), dim_l)


def quality_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Verdicts of the payment checks after each landing day's files; stored under ``root``."""
    return _stored(payment_check_history(_payments(spark, tables_dir), _dim_loans(spark, tables_dir)), "quality_history", root)


def stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.stage_metrics(_loans(spark, tables_dir), _payments(spark, tables_dir))


# ------------------------------------------------------------------ full refresh

def refresh_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the full refresh into ``root`` (default: a ``warehouse`` folder in the shared work dir)."""
    root = root or f"{shared_work_dir(spark)}/warehouse"
    return warehouse.refresh_warehouse(spark, _loans(spark, tables_dir), _payments(spark, tables_dir),
                                       root)


# ------------------------------------------------------------------ loan changes

def loan_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loan dimension after applying every landed loan change row to it."""
    from ledgerlake.plans.upsert import loan_upsert as apply_changes

    merged, _ = apply_changes(_dim_loans(spark, tables_dir), read_loan_changes(spark, tables_dir))
    return merged


def loan_change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest loan changes that do not parse, with their reason."""
    from ledgerlake.plans.upsert import loan_upsert as apply_changes

    _, bad = apply_changes(_dim_loans(spark, tables_dir), read_loan_changes(spark, tables_dir))
    return bad


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.loan_history(_dim_loans(spark, tables_dir), read_loan_changes(spark, tables_dir))


def loan_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every version of each loan, stored under ``root`` with the changes that could not be read.

    Both tables are published together; the default root is the ``loan_history``
    folder in the shared work dir.
    """
    store = TableStore(spark, root or f"{shared_work_dir(spark)}/loan_history")
    run = new_run_id()
    store.write(_history(spark, tables_dir), run, "loan_history")
    store.write(history.unreadable_changes(read_loan_changes(spark, tables_dir)), run, "loan_change_rejects")
    store.commit(run)
    return store.read(run, "loan_history")


def payment_loan_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with its loan's customer, product and status at the time of payment."""
    return history.payment_loan_state(_stg_payments(spark, tables_dir), _history(spark, tables_dir))


# ---------------------------------------------------------------- payment schedule

def _serviced(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None) -> tuple[DataFrame, DataFrame, _dt.date | str]:
    """Staged loans and payments of the serviced portfolio, and the day to measure at."""
    loans = read_serviced_loans(spark, tables_dir)
    payments = read_serviced_payments(spark, tables_dir)
    if as_of is None:
        as_of = payments.agg(F.max(landing_date(F.col("source_file"))).alias("d")).first()["d"]
    # Without any landed file nothing is due yet.
    return staging.stg_loans(loans), staging.stg_payments(payments), as_of or _dt.date.min


def _stored(df: DataFrame, name: str, root: str | None) -> DataFrame:
    """Publish ``df`` as the current ``name`` table under ``root`` (default: that folder in the shared work dir)."""
    store = TableStore(df.sparkSession, root or f"{shared_work_dir(df.sparkSession)}/{name}")
    run = new_run_id()
    store.write(df, run, name)
    store.commit(run)
    return store.read(run, name)


def instalment_ledger(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Every instalment of the serviced portfolio due by ``as_of`` (default: the newest payment
    landing day), with the day it was covered; stored under ``root``."""
    return _stored(instalments.instalment_ledger(*_serviced(spark, tables_dir, as_of)), "instalment_ledger", root)


def delinquency_roll_rates(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Moves of the serviced portfolio's loans between current, late and repaid, month by month."""
    return instalments.delinquency_roll_rates(*_serviced(spark, tables_dir, as_of))


def loan_balances(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None,
                  root: str | None = None) -> DataFrame:
    """What each loan of the serviced portfolio owed after each instalment period; stored under ``root``."""
    return _stored(instalments.loan_balances(*_serviced(spark, tables_dir, as_of)), "loan_balances", root)


def late_payment_forecast(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """How likely the serviced portfolio's instalments are to be covered over 30 days late, a month ahead."""
    return forecast.late_payment_forecast(*_serviced(spark, tables_dir, as_of))


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values, spread, casing, numbers and most frequent value of every raw column."""
    return profile.source_profile(_loans(spark, tables_dir), _payments(spark, tables_dir))


def orphan_payment_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each payment without a customer has none."""
    return orphans.orphan_payment_causes(_fct(spark, tables_dir), _loans(spark, tables_dir),
                                         _dim_loans(spark, tables_dir), read_loan_changes(spark, tables_dir))


# ------------------------------------------------------------- terms and contract

def schedule_delinquency(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Delinquency against each loan's instalment schedule, as of the newest payment landing day."""
    from ledgerlake.plans.schedule import schedule_delinquency as report

    if as_of is None:
        as_of = latest_landing_date(spark, tables_dir)
    return report(_dim_loans(spark, tables_dir), _stg_payments(spark, tables_dir), as_of)


def loan_schedule_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per-loan instalment, amounts due and paid, and days past due."""
    from ledgerlake.plans.schedule import loan_schedule_status as status

    if as_of is None:
        as_of = latest_landing_date(spark, tables_dir)
    return status(_dim_loans(spark, tables_dir), _stg_payments(spark, tables_dir), as_of)


def customers_with_inconsistent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlake.plans.schedule import customers_with_inconsistent_payments as report

    return report(_dim_loans(spark, tables_dir), _stg_payments(spark, tables_dir))


def raw_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlake.plans.validation import raw_schema_validation as validate

    return validate(_loans(spark, tables_dir), _payments(spark, tables_dir))


def quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that break the landing contract, one row each with its violations."""
    from ledgerlake.plans.validation import quarantined_records as quarantine_of

    return quarantine_of(raw_schema_validation(spark, tables_dir))


def payment_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and gap length in days, the number of consecutive-payment gaps."""
    return delinquency.gap_histogram(_stg_payments(spark, tables_dir), _dim_loans(spark, tables_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

def _cleaning_sql() -> dict[str, str]:
    from ledgerlake.plans import sql_fragments as sqlf
    from ledgerlake.plans.staging import TAGGED_LOANS_SQL, TAGGED_PAYMENTS_SQL

    rep = sqlf.repair_json("borrower_info")
    return {
        "clean_money": f"""SELECT source_file, line_number, principal_amount AS principal_text,
            {sqlf.money('principal_amount')} AS principal_amount FROM loan_records""",
        "parse_dates": f"""SELECT source_file, line_number, origination_date AS date_text,
            {sqlf.origination_date('origination_date')} AS origination_date FROM loan_records""",
        "repair_json": f"""SELECT source_file, line_number, repaired, {sqlf.strict_object('repaired')} AS valid
            FROM (SELECT source_file, line_number, {rep} AS repaired FROM loan_records)""",
        "normalize_category": f"""SELECT source_file, line_number, product_type AS product_type_raw,
            lower({sqlf.trim('product_type')}) AS product_type FROM loan_records""",
        "cast_loan_numbers": f"""SELECT source_file, line_number, {sqlf.number('interest_rate')} AS interest_rate,
            {sqlf.integer('term_months')} AS term_months FROM loan_records""",
        "extract_borrower_info": f"""SELECT source_file, line_number, p_credit_score AS credit_score,
            p_employment AS employment, p_annual_income AS annual_income, p_years_employed AS years_employed,
            fields_ok AS convertible FROM ({TAGGED_LOANS_SQL}) t WHERE json_ok""",
        "normalize_timestamps": f"""SELECT payment_id, source_file, line_number, timestamp AS timestamp_text,
            timestamp_utc, (timestamp IS NULL OR timestamp_utc IS NOT NULL) AS parsed
            FROM ({TAGGED_PAYMENTS_SQL}) t""",
        "flatten_payment_json": f"""SELECT payment_id, source_file, line_number, payment_method_type,
            payment_last_four, payment_bank, source, user_agent FROM ({TAGGED_PAYMENTS_SQL}) t""",
    }


CLEANING_SQL = _cleaning_sql()
CLEAN_MONEY_SQL = CLEANING_SQL["clean_money"]
PARSE_DATES_SQL = CLEANING_SQL["parse_dates"]
REPAIR_JSON_SQL = CLEANING_SQL["repair_json"]
NORMALIZE_CATEGORY_SQL = CLEANING_SQL["normalize_category"]
CAST_LOAN_NUMBERS_SQL = CLEANING_SQL["cast_loan_numbers"]
EXTRACT_BORROWER_INFO_SQL = CLEANING_SQL["extract_borrower_info"]
NORMALIZE_TIMESTAMPS_SQL = CLEANING_SQL["normalize_timestamps"]
FLATTEN_PAYMENT_JSON_SQL = CLEANING_SQL["flatten_payment_json"]
