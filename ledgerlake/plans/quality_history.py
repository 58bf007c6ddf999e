"""Verdicts of the payment checks after each day's files, with an alert on the day a check starts to fail.

Staging again for every day would read the whole history thousands of times.
Instead each payment id tells on which landing days another of its lines became
the kept one. A line then counts from the day it enters to the day it leaves,
and sums over these changes give every check's value on every day. After the
first aggregate there is at most one row per payment id and landing day, and
what is summed over time has one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import landing_date
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.plans.quality import PAYMENT_ROW_BOUNDS
from ledgerlake.plans.staging import parsed_payment_columns, payment_order, payment_parse_reason


def _kept_line_changes(payments: DataFrame) -> DataFrame:
    """``landed``, and ``n`` = 1 for a staged line that becomes the kept one of its id then, -1 for one that stops to be."""
    order = [c.alias(f"o{i}") for i, c in enumerate(payment_order())]
    lines = parsed_payment_columns(payments).select(
        "payment_id", "landed", F.struct(*order).alias("place"), "loan_id", F.col("p_amount").alias("amount"),
        F.to_date("timestamp_utc").alias("day"), payment_parse_reason().isNull().alias("readable"))
    best = first_per_key(lines, ["payment_id", "landed"], [F.col("place")], ["place", "loan_id", "amount", "day", "readable"])
    by_day = Window.partitionBy("payment_id").orderBy("landed")
    fields = F.struct("place", "loan_id", "amount", "day", "readable")
    kept = best.withColumn("kept", F.min(fields).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    moved = (kept.withColumn("before", F.lag("kept").over(by_day))
             .where(F.col("before").isNull() | (F.col("kept.place") != F.col("before.place"))))
    both = F.array(F.struct(F.lit(1).alias("n"), F.col("kept").alias("line")), F.struct(F.lit(-1).alias("n"), F.col("before").alias("line")))
    return (moved.select("payment_id", "landed", F.explode(both).alias("e")).where("e.line.readable")
            .select("payment_id", "landed", "e.n", "e.line.loan_id", "e.line.amount", "e.line.day"))


def _newest_day(changes: DataFrame, days: DataFrame) -> DataFrame:
    """The newest payment day among the lines kept on each landing day."""
    by_landing = Window.partitionBy("day").orderBy("landed")
    counts = (changes.where(F.col("day").isNotNull()).groupBy("day", "landed").agg(F.sum("n").alias("n"))
              .withColumn("held", F.sum("n").over(by_landing) > 0))
    turns = (counts.withColumn("before", F.coalesce(F.lag("held").over(by_landing), F.lit(False)))
             .where(F.col("held") != F.col("before")).withColumn("until", F.lead("landed").over(by_landing)).where("held"))
    # A day that loses all its payments again counts on the landing days between only.
    lost = turns.where(F.col("until").isNotNull()).select(
        F.explode(F.sequence("landed", F.date_sub("until", 1))).alias("landed"), F.col("day").alias("for_a_time"))
    stays = turns.where(F.col("until").isNull()).groupBy("landed").agg(F.max("day").alias("for_good"))
    return (days.join(stays, "landed", "left").join(lost.groupBy("landed").agg(F.max("for_a_time").alias("for_a_time")), "landed", "left")
            .select("landed", F.greatest(F.max("for_good").over(Window.orderBy("landed")), "for_a_time").alias("newest")))


def quality_history(payments: DataFrame, dim_loans: DataFrame) -> DataFrame:
    """One row per landing day and payment check: its value, verdict and whether it starts to fail.

    A file without a landing day counts as landed on the first. ``value`` is what
    the check counts; for freshness, the days since the newest payment.
    """
    payments = payments.withColumn("landed", landing_date(F.col("source_file")))
    first = payments.agg(F.min("landed")).first()[0]
    payments = payments.withColumn("landed", F.coalesce("landed", F.lit(first).cast("date")))
    days = payments.select("landed").distinct().where("landed IS NOT NULL")
    changes = _kept_line_changes(payments)
    known = dim_loans.select("loan_id", F.lit(True).alias("known"))
    n = F.col("n")
    per_loan = changes.groupBy("landed", "loan_id").agg(
        F.sum(n).alias("rows"), F.sum(F.when(F.col("payment_id").isNull(), n)).alias("nulls"),
        F.sum(F.when(F.col("amount") <= 0, n)).alias("bad"))
    daily = per_loan.join(known, "loan_id", "left").groupBy("landed").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.sum("bad").alias("bad"),
        F.sum(F.when(F.col("known").isNull(), F.col("rows"))).alias("orphans"))
    # From here on there is one row per landing day (and check).
    so_far = Window.orderBy("landed").rowsBetween(Window.unboundedPreceding, 0)
    total = days.join(daily, "landed", "left").select(
        "landed", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("rows", "nulls", "bad", "orphans")])
    found = total.join(_newest_day(changes, days), "landed")
    age = F.datediff("landed", "newest").cast("long")
    checks = [("stg_payments_no_null_ids", F.col("nulls"), F.col("nulls") == 0),
              # Every id has one kept line, so only the one without an id is not distinct.
              ("stg_payments_unique_ids", F.col("nulls"), F.col("nulls") == 0),
              ("stg_payments_positive_amount", F.col("bad"), F.col("bad") == 0),
              ("stg_payments_freshness", age, F.col("rows") > 0),
              ("stg_payments_row_count", F.col("rows"), F.col("rows").between(*PAYMENT_ROW_BOUNDS)),
              ("fct_payments_referential_integrity", F.col("orphans"), F.lit(True))]
    rows = found.select("landed", F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.alias("value"), passed.alias("passed"))
        for name, value, passed in checks])).alias("c")).select(F.col("landed").alias("landing_date"), "c.*")
    passed_before = F.coalesce(F.lag("passed").over(Window.partitionBy("check_name").orderBy("landing_date")), F.lit(True))
    return rows.withColumn("alert", ~F.col("passed") & passed_before)
