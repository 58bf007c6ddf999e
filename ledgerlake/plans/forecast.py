"""How likely an instalment is to be covered over 30 days late, said a month before it falls due.

The forecast looks at what a loan has paid until 31 days before the due date:
how many instalments it is behind, and for how many months nothing came in.
The probability is the share of late instalments among those of all loans that
looked the same at that distance, as far as their outcome was known by then.
Nothing that happens later can change a forecast, so past ones can be judged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.instalments import daily_payments, scheduled_loans

#: Days between forecast and due date, and after it until an instalment counts as late.
AHEAD, GRACE = 31, 30
#: Due dates from so many days before the given day are forecast.
BACK = 396


def _clamp(x: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(x, F.lit(low)), F.lit(high))


def _looks(loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Every instalment with its loan's look at the time of the forecast, and whether it came to be covered late.

    Both days on which an instalment looks at its loan's payments are put among
    these, so that one running total per loan serves all of its instalments.
    The instalments take their terms along. Joined to them afterwards, these
    would look small enough to be sent to every task, because Spark judges
    their size by the number of loans.
    """
    last = F.lit(str(as_of)).cast("date")
    due = (loans.where("n_due > 0").select("*", F.explode(F.sequence(F.lit(1), "n_due")).alias("instalment_no"))
           .withColumn("due_date", F.add_months("origination_date", F.col("instalment_no"))))
    days = F.array(*[F.struct(F.lit(kind).alias("kind"), F.date_add("due_date", after).alias("day"))
                     for kind, after in ((1, -AHEAD), (2, GRACE))])
    terms = ["loan_id", "instalment_no", "due_date", "origination_date", "instalment"]
    looks = due.select(*terms, F.explode(days).alias("at")).select(*terms, "at.*")
    paid = payments.select("loan_id", F.lit(0).alias("kind"), "day", "cents", F.col("day").alias("paid_on"))
    so_far = (Window.partitionBy("loan_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0))
    seen = (looks.unionByName(paid, allowMissingColumns=True)
            .withColumn("total", F.coalesce(F.sum("cents").over(so_far), F.lit(0)))
            .withColumn("latest", F.max("paid_on").over(so_far)).where("kind > 0")
            .groupBy(*terms).agg(
                F.max(F.when(F.col("kind") == 1, F.col("total"))).alias("before"),
                F.max(F.when(F.col("kind") == 1, F.col("latest"))).alias("latest"),
                F.max(F.when(F.col("kind") == 2, F.col("total"))).alias("after")))
    behind = F.col("instalment_no") - 1 - F.expr("before div instalment")
    silent = F.datediff(F.date_sub("due_date", AHEAD), F.coalesce("latest", "origination_date"))
    known = F.datediff(last, "due_date") >= GRACE
    return seen.select(
        "loan_id", "instalment_no", "due_date", _clamp(behind, -2, 4).cast("int").alias("behind"),
        _clamp(F.floor(silent / 31), 0, 3).cast("int").alias("silent"),
        F.when(known, F.col("after") < F.col("instalment_no") * F.col("instalment")).alias("late"))


def late_payment_forecast(loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The probability of being covered over 30 days late, for instalments due from 396 days before
    ``as_of`` to 31 days after it, and ``late``, the outcome where it is known."""
    last = F.lit(str(as_of)).cast("date")
    scheduled = scheduled_loans(loans, _dt.date.fromisoformat(str(as_of)) + _dt.timedelta(AHEAD))
    looks = _looks(scheduled, daily_payments(payments, as_of), as_of)
    wanted = looks.where(F.datediff(last, "due_date") <= BACK)
    look = ["behind", "silent"]
    # An outcome is known GRACE days after its due date, and serves due dates AHEAD days later.
    known = (looks.where(F.col("late").isNotNull()).groupBy(*look, F.date_add("due_date", GRACE + AHEAD).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late")))
    asked = wanted.select(*look, F.col("due_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("n_late")).distinct()
    # From here on there is at most one row per day and look.
    rows = known.unionByName(asked).groupBy(*look, "day").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))
    same = Window.partitionBy(*look).orderBy("day")
    every = Window.orderBy("day")
    usual = (F.sum("n_late").over(every) + 0.5) / (F.sum("n").over(every) + 1)
    rates = rows.select(*look, F.col("day").alias("due_date"),
                        ((F.sum("n_late").over(same) + usual) / (F.sum("n").over(same) + 1)).alias("probability"))
    return (wanted.join(F.broadcast(rates), [*look, "due_date"])
            .select("loan_id", "instalment_no", "due_date", "probability", "late"))
