"""Loan terms versus payments: contractual schedules and inconsistent payments.

The gap-based report flags a loan when payments pause for more than 60 days;
it cannot see a borrower who pays too little or stops paying. Here each loan
gets its level monthly instalment from principal, annual rate and term
(standard annuity formula; principal / term when the rate is 0) with
instalments due on the origination day of each following month (clamped to
the month's end). Up to an as-of date:

* instalments due = due dates on or before the as-of date (at most the term);
* amount paid = all payments with a positive amount up to that date;
* covered = whole instalments the paid amount covers;
* days past due = days from the first uncovered due date to the as-of date
  (0 when every due instalment is covered); delinquent when over 30.

All per-loan work is closed-form: no schedule rows are exploded, and
payments are summed per loan with a partially combined aggregate before
they meet the loans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import is_after_maturity
from ledgerlake.operators.rates import rate_by_group
from ledgerlake.plans.delinquency import ELIGIBLE_STATUSES

DAYS_PAST_DUE_LIMIT = 30
ABOVE_SCHEDULE_FACTOR = 2.0


def instalment(principal: Column, annual_rate_pct: Column, term: Column) -> Column:
    """Level monthly payment of an amortising loan."""
    r = annual_rate_pct / 1200.0
    annuity = principal * r / (1 - F.pow(1 + r, -term.cast("double")))
    return F.when(term > 0, F.when(r == 0, principal / term).otherwise(annuity))


def _months_due(origination: Column, as_of: Column, term: Column) -> Column:
    """Number of due dates (origination + k months, k >= 1) on or before ``as_of``, capped at term."""
    k = ((F.year(as_of) - F.year(origination)) * 12 + F.month(as_of) - F.month(origination))
    k = F.when(F.add_months(origination, k) > as_of, k - 1).otherwise(k)
    return F.least(F.greatest(k, F.lit(0)), term)


def loan_schedule_status(dim_loans: DataFrame, payments: DataFrame, as_of: _dt.date | str,
                         statuses=ELIGIBLE_STATUSES) -> DataFrame:
    """Per loan with usable terms: instalment, instalments due, paid, shortfall and days past due."""
    as_of_c = F.lit(str(as_of)).cast("date")
    paid = (payments.where(F.col("timestamp_utc").isNotNull() & (F.to_date("timestamp_utc") <= as_of_c)
                      & (F.col("amount") > 0))
            .groupBy("loan_id").agg(F.sum("amount").alias("amount_paid")))
    loans = dim_loans.where(F.col("status").isin(list(statuses))
                            & (F.col("principal_amount") > 0) & (F.col("term_months") > 0)
                            & (F.col("interest_rate") >= 0)
                            & (F.col("origination_date") <= as_of_c))
    inst = instalment(F.col("principal_amount"), F.col("interest_rate"), F.col("term_months"))
    out = (loans.join(paid, "loan_id", "left")
           .withColumn("amount_paid", F.coalesce(F.col("amount_paid"), F.lit(0.0)))
           .withColumn("instalment", inst)
           .withColumn("instalments_due", _months_due(F.col("origination_date"), as_of_c,
                                                      F.col("term_months")).cast("int"))
           .withColumn("amount_due", F.col("instalment") * F.col("instalments_due"))
           .withColumn("instalments_covered",
                       F.floor(F.least(F.try_divide("amount_paid", "instalment") + 1e-9,
                                       F.col("term_months").cast("double"))).cast("int")))
    first_uncovered = F.add_months(F.col("origination_date"), F.col("instalments_covered") + 1)
    dpd = F.when(F.col("instalments_covered") >= F.col("instalments_due"), F.lit(0)) \
        .otherwise(F.datediff(as_of_c, first_uncovered))
    return out.select(
        "loan_id", "product_type", "status", "origination_date", "term_months",
        F.round("instalment", 2).alias("instalment"), "instalments_due",
        F.round("amount_due", 2).alias("amount_due"), F.round("amount_paid", 2).alias("amount_paid"),
        F.round(F.greatest(F.col("amount_due") - F.col("amount_paid"), F.lit(0.0)), 2).alias("shortfall"),
        dpd.cast("int").alias("days_past_due"),
        (dpd > DAYS_PAST_DUE_LIMIT).cast("int").alias("is_delinquent_30"))


def schedule_delinquency(dim_loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per product: loans measured against their schedule, those over 30 days past due, and the rate."""
    status = loan_schedule_status(dim_loans, payments, as_of)
    rates = rate_by_group(status, "product_type", "is_delinquent_30")
    extra = status.groupBy("product_type").agg(
        F.round(F.sum("shortfall"), 2).alias("total_shortfall"),
        F.round(F.avg("days_past_due"), 2).alias("avg_days_past_due"))
    return rates.join(extra, "product_type").orderBy(F.col("product_type").asc_nulls_last())


def customers_with_inconsistent_payments(dim_loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers with payments that contradict their loan's terms, counted by kind.

    Kinds: before origination; after maturity (origination + term months);
    zero or negative amount; more than twice the contractual instalment.
    Only payments that resolve to a loan with a customer are considered.
    """
    loans = dim_loans.where(F.col("customer_id").isNotNull()).select(
        "loan_id", "customer_id", "origination_date", "term_months",
        instalment(F.col("principal_amount"), F.col("interest_rate"), F.col("term_months"))
        .alias("instalment"))
    p = (payments.select("payment_id", "loan_id", "amount",
                         F.to_date("timestamp_utc").alias("payment_date"))
         .join(loans, "loan_id"))
    d = F.col("payment_date")
    flags = {
        "before_origination": d < F.col("origination_date"),
        "after_maturity": is_after_maturity(d, F.col("origination_date"), F.col("term_months")),
        "non_positive_amount": F.col("amount") <= 0,
        "above_schedule": F.col("amount") > F.col("instalment") * ABOVE_SCHEDULE_FACTOR,
    }
    any_flag = F.lit(False)
    for c in flags.values():
        any_flag = any_flag | F.coalesce(c, F.lit(False))
    out = p.groupBy("customer_id").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count(F.lit(1)).alias("payments"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in flags.items()],
        F.count_if(any_flag).alias("inconsistent_payments"))
    return (out.where(F.col("inconsistent_payments") > 0)
            .withColumn("inconsistent_share",
                        F.round(F.col("inconsistent_payments") / F.col("payments"), 4)))
