"""Incremental monthly load of the payment fact.

The fact is stored by UTC payment month (``payment_month`` = year*100 + month,
NULL for payments without a time). Each run takes the payment files landed since
the run before, finds which payments got another kept line, and rewrites just
the months that these enter or leave: the month's other rows are copied, so no
other month and no older payment line is read. All rewritten months and the
state are published together, so a run that stops part way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.staging import POSITION
from ledgerlake.plans.star import fct_payments
from ledgerlake.schemas import FCT_PAYMENT_COLUMNS
from ledgerlake.sources.buckets import Update, buckets_in
from ledgerlake.streaming.payments import PAYMENT_DETAILS, PaymentStream, payment_month, staged


def _month_bucket():
    return F.coalesce("payment_month", F.lit(0))


class IncrementalPaymentFact(PaymentStream):
    """Payment fact maintained month by month as payment files land."""

    TABLES = PaymentStream.TABLES | {
        "fct_payments": ("payment_id string, loan_id string, customer_id string, payment_date_key int, amount double, "
                         f"{PAYMENT_DETAILS}, timestamp_utc timestamp_ntz, payment_month int", _month_bucket)}

    def __init__(self, spark: SparkSession, root: str, dim_loans: DataFrame):
        super().__init__(spark, root)
        self.dim_loans = dim_loans

    def take(self, update: Update, lines: DataFrame, number: int) -> tuple[DataFrame, DataFrame]:
        before, after = super().take(update, lines, number)
        line = ["payment_id", *POSITION]
        old = before.select(*[F.col(c).alias(f"old_{c}") for c in line], F.col("timestamp_utc").alias("old_time"))
        same_id = F.col("payment_id").eqNullSafe(F.col("old_payment_id"))
        same_line = (F.col("source_file") == F.col("old_source_file")) & (F.col("line_number") == F.col("old_line_number"))
        changed = update.keep(after.join(old, same_id, "left").where(~F.coalesce(same_line, F.lit(False))), "changed")
        entered = changed.select(payment_month(F.col("timestamp_utc")).alias("payment_month"))
        left = changed.where(F.col("old_source_file").isNotNull()).select(payment_month(F.col("old_time")).alias("payment_month"))
        months = buckets_in(entered.unionByName(left), _month_bucket)
        rows = (fct_payments(staged(changed), self.dim_loans)
                .withColumn("payment_month", payment_month(F.col("timestamp_utc"))))
        gone = changed.select(F.col("payment_id").alias("gone"))
        kept = update.read("fct_payments", months).join(gone, F.col("payment_id").eqNullSafe(F.col("gone")), "left_anti")
        update.replace("fct_payments", kept.unionByName(rows), months)
        return before, after

    def fact(self) -> DataFrame:
        """The stored fact: every staged payment with its customer, date key and month."""
        return self.table("fct_payments").select(*FCT_PAYMENT_COLUMNS, "payment_month")
