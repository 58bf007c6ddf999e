"""Thirty-day delinquency: a loan is delinquent when two consecutive payments are over 60 days apart.

Only loans whose status is exactly ``active``, ``default`` or ``charged_off``
are measured, and only when they have a measurable gap (at least two
payments, one of them timed). Time before the first payment and after the
last is not considered; amounts and terms play no part.

The functions take the payment rows (the payment fact, or the staged
payments, which hold the same rows and the columns used here: payment_id,
loan_id, amount, timestamp_utc). Report queries go through ``daily_gap_summary``: payments are reduced to one
row per (loan, day) *before* they meet the loan dimension, so the join, the
window and the shuffle see at most one row per loan and day even for a loan
that carries a large share of all payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gaps import daily_gap_summary, event_gaps
from ledgerlake.operators.joins import join_matched
from ledgerlake.operators.rates import rate_by_group

ELIGIBLE_STATUSES = ["active", "default", "charged_off"]
MAX_GAP_DAYS = 60


def eligible_loans(dim_loans: DataFrame, statuses: Sequence[str] = ELIGIBLE_STATUSES) -> DataFrame:
    """Loans whose status is exactly one of ``statuses`` (case-sensitive, not trimmed)."""
    return dim_loans.where(F.col("status").isin(list(statuses)))


def eligible_loan_payments(payments: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Payments of eligible loans with the loan's product, status and term."""
    j = join_matched(payments.select("payment_id", "loan_id", "amount", "timestamp_utc"),
                     eligible_loans(dim_loans), "loan_id", ["product_type", "status", "term_months"])
    return j.select("payment_id", "loan_id", "product_type", "status", "term_months", "amount",
                    "timestamp_utc")


def payment_gaps(payments: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Each eligible payment with the previous payment's time and the calendar days since it."""
    return gaps_of_eligible_payments(eligible_loan_payments(payments, dim_loans))


def gaps_of_eligible_payments(eligible: DataFrame) -> DataFrame:
    """``payment_gaps`` from already matched eligible payments (read several times: store them first)."""
    e = eligible.select("loan_id", "product_type", "payment_id", "timestamp_utc")
    g = event_gaps(e, "loan_id", "timestamp_utc", "payment_id")
    return g.select("loan_id", "product_type", "payment_id", "timestamp_utc",
                    F.col("prev_ts").alias("prev_payment"),
                    F.col("days_since_prev").cast("int").alias("days_since_prev"))


def loan_delinquency_flags(payments: DataFrame, dim_loans: DataFrame,
                           max_gap_days: int = MAX_GAP_DAYS,
                           loan_columns: Sequence[str] = ("product_type",)) -> DataFrame:
    """Per measurable eligible loan: ``is_delinquent_30`` = 1 when some gap exceeds the threshold.

    A loan is measurable when it has at least two payments and at least one
    non-NULL payment time (then its second payment has a previous time).
    """
    return flags_of_gaps(daily_gap_summary(payments.select("loan_id", "timestamp_utc"), "loan_id", "timestamp_utc"),
                         dim_loans, max_gap_days, loan_columns)


def flags_of_gaps(summary: DataFrame, dim_loans: DataFrame, max_gap_days: int = MAX_GAP_DAYS,
                  loan_columns: Sequence[str] = ("product_type",)) -> DataFrame:
    """``loan_delinquency_flags`` from each loan's gap summary."""
    measurable = summary.where((F.col("n_events") >= 2) & (F.col("n_timed") >= 1))
    loans = eligible_loans(dim_loans).select("loan_id", *loan_columns)
    return measurable.join(loans, "loan_id").select(
        "loan_id", *loan_columns,
        F.when(F.coalesce(F.col("max_gap_days"), F.lit(0)) > max_gap_days, 1).otherwise(0)
        .cast("int").alias("is_delinquent_30"))


def rpt_delinquency(payments: DataFrame, dim_loans: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Delinquency rate by product: total and delinquent measurable loans, percent to 2 places."""
    return rate_by_group(loan_delinquency_flags(payments, dim_loans, max_gap_days), "product_type",
                         "is_delinquent_30")


def delinquency_rate_by_channel(payments: DataFrame, dim_loans: DataFrame,
                                max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """The same rate grouped by origination channel (NULL forms its own group)."""
    flags = loan_delinquency_flags(payments, dim_loans, max_gap_days, ("origination_channel",))
    return rate_by_group(flags, "origination_channel", "is_delinquent_30")


def delinquency_by_origination_year(payments: DataFrame, dim_loans: DataFrame,
                                    max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """The rate by product within each origination-year cohort."""
    flags = loan_delinquency_flags(payments, dim_loans, max_gap_days, ("product_type", "origination_date"))
    flags = flags.withColumn("origination_year", F.year("origination_date").cast("int"))
    out = rate_by_group(flags, ["origination_year", "product_type"], "is_delinquent_30")
    return out.select("origination_year", "product_type", "total_loans", "delinquent_loans",
                      "delinquency_rate_pct")


def gap_histogram(payments: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """Per product and gap length in days: how many measured payment gaps have that length.

    Built from the per-(loan, day) summary: a day with n timed payments adds
    n - 1 gaps of 0 days, and a day after an earlier active day adds one gap
    equal to their distance. This is the multiset of ``payment_gaps`` days,
    computed without a per-payment window.
    """
    daily = (payments.where(F.col("timestamp_utc").isNotNull())
             .groupBy("loan_id", F.to_date("timestamp_utc").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    loans = eligible_loans(dim_loans).select("loan_id", "product_type")
    w = Window.partitionBy("loan_id").orderBy("day")
    d = (daily.join(loans, "loan_id")
         .withColumn("gap", F.datediff("day", F.lag("day").over(w))))
    across = d.where(F.col("gap").isNotNull()).select("product_type", "gap", F.lit(1).alias("w"))
    within = d.where(F.col("n") > 1).select("product_type", F.lit(0).alias("gap"),
                                             (F.col("n") - 1).alias("w"))
    return (across.unionByName(within)
            .groupBy("product_type", "gap").agg(F.sum("w").cast("long").alias("gap_count")))


def approx_payment_gap_quantiles(payments: DataFrame, dim_loans: DataFrame,
                                 quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per product: number of measured gaps and their p50, p90 and p99 in days.

    Gap lengths are small whole numbers, so the per-product histogram has at
    most a few thousand rows whatever the data size; the quantiles read off
    its cumulative counts are exact (the value at rank ceil(q * n)), which
    is within any approximation tolerance.
    """
    h = gap_histogram(payments, dim_loans)
    by_gap = Window.partitionBy("product_type").orderBy("gap")
    whole = Window.partitionBy("product_type")
    c = (h.withColumn("cum", F.sum("gap_count").over(by_gap.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("total", F.sum("gap_count").over(whole)))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.col("total").cast("decimal(20,0)") * F.lit(q).cast("decimal(6,4)")), F.col("gap")))
            .cast("double").alias(n) for q, n in zip(quantiles, names)]
    return (c.groupBy("product_type")
            .agg(F.max("total").cast("long").alias("gap_count"), *aggs)
            .select("product_type", "gap_count", *names))


# ------------------------------------------------------- reference SQL (DuckDB)

def _with_gaps() -> str:
    from ledgerlake.plans.star import WITH_STAR_SQL
    return WITH_STAR_SQL + """,
eligible_loans AS (SELECT * FROM dim_loans WHERE status IN ('active', 'default', 'charged_off')),
eligible_loan_payments AS (
  SELECT f.payment_id, f.loan_id, l.product_type, l.status, l.term_months, f.amount, f.timestamp_utc
  FROM fct_payments f JOIN eligible_loans l ON f.loan_id = l.loan_id),
payment_gaps AS (
  SELECT loan_id, product_type, payment_id, timestamp_utc, prev_payment,
         CAST(date_diff('day', CAST(prev_payment AS DATE), CAST(timestamp_utc AS DATE)) AS INTEGER)
           AS days_since_prev
  FROM (SELECT *, lag(timestamp_utc) OVER (PARTITION BY loan_id
                    ORDER BY timestamp_utc NULLS LAST, payment_id NULLS LAST) AS prev_payment
        FROM eligible_loan_payments)),
flags AS (
  SELECT loan_id, product_type,
         CAST(max(CASE WHEN days_since_prev > 60 THEN 1 ELSE 0 END) AS INTEGER) AS is_delinquent_30
  FROM payment_gaps GROUP BY loan_id, product_type
  HAVING count(prev_payment) > 0)
"""


WITH_GAPS_SQL = _with_gaps()

ELIGIBLE_LOANS_SQL = WITH_GAPS_SQL + "SELECT * FROM eligible_loans"
ELIGIBLE_LOAN_PAYMENTS_SQL = WITH_GAPS_SQL + "SELECT * FROM eligible_loan_payments"
PAYMENT_GAPS_SQL = WITH_GAPS_SQL + "SELECT * FROM payment_gaps"
LOAN_DELINQUENCY_FLAGS_SQL = WITH_GAPS_SQL + "SELECT * FROM flags"
RPT_DELINQUENCY_SQL = WITH_GAPS_SQL + """
SELECT product_type, count(*) AS total_loans, CAST(sum(is_delinquent_30) AS BIGINT) AS delinquent_loans,
       round(sum(is_delinquent_30) / count(*) * 100, 2) AS delinquency_rate_pct
FROM flags GROUP BY product_type ORDER BY product_type NULLS LAST"""
DELINQUENCY_RATE_BY_CHANNEL_SQL = WITH_GAPS_SQL + """
SELECT l.origination_channel, count(*) AS total_loans, CAST(sum(f.is_delinquent_30) AS BIGINT) AS delinquent_loans,
       round(sum(f.is_delinquent_30) / count(*) * 100, 2) AS delinquency_rate_pct
FROM flags f JOIN dim_loans l ON f.loan_id = l.loan_id
GROUP BY l.origination_channel ORDER BY l.origination_channel NULLS LAST"""
DELINQUENCY_BY_ORIGINATION_YEAR_SQL = WITH_GAPS_SQL + """
SELECT CAST(year(l.origination_date) AS INTEGER) AS origination_year, f.product_type, count(*) AS total_loans,
       CAST(sum(f.is_delinquent_30) AS BIGINT) AS delinquent_loans,
       round(sum(f.is_delinquent_30) / count(*) * 100, 2) AS delinquency_rate_pct
FROM flags f JOIN dim_loans l ON f.loan_id = l.loan_id
GROUP BY 1, 2 ORDER BY 1, 2"""
PAYMENT_GAP_HISTOGRAM_SQL = WITH_GAPS_SQL + """
SELECT product_type, days_since_prev AS gap, count(*) AS gap_count
FROM payment_gaps WHERE days_since_prev IS NOT NULL GROUP BY 1, 2"""
