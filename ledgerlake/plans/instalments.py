"""Payments against the schedule that a loan's terms set: instalments, month-end states and balances.

Every loan has one level instalment a month, due on the day of origination or,
in shorter months, on the last day. Money is counted in whole cents. Payments
are summed per loan and day (or month) before anything else, so a loan with
very many payments brings no more rows than the calendar has days.

Left out are loans without usable terms (principal above 0, rate from 0 to 100,
at least one month, and an instalment that isn't 0 after rounding) and amounts
beyond ``MOST`` dollars.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest principal and payment that is counted, so that sums of cents stay exact.
MOST = 1e13
#: Days past due up to which a loan counts as current, and the states beyond.
STATES = [(30, "current"), (60, "late_31_60"), (90, "late_61_90")]
WORST, REPAID = "late_over_90", "repaid"


def _cents(amount: Column) -> Column:
    """Dollars as whole cents, halves away from zero."""
    return F.when(F.abs(amount) < MOST, F.round(F.round(amount, 2) * 100).cast("long"))


def level_instalment(principal: Column, rate_percent: Column, months: Column) -> Column:
    """Monthly payment that repays ``principal`` over ``months`` at a twelfth of the yearly rate each."""
    monthly = rate_percent / 1200
    return F.when(rate_percent == 0, principal / months).otherwise(
        principal * monthly / -F.expm1(-months * F.log1p(monthly)))


def _months_due(origination: Column, day: Column) -> Column:
    """How many due dates lie on or before ``day``, however long the term is."""
    months = (F.year(day) - F.year(origination)) * 12 + F.month(day) - F.month(origination)
    return F.greatest(F.lit(0), F.when(F.add_months(origination, months) > day, months - 1).otherwise(months))


def scheduled_loans(loans: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Loans with usable terms, their ``instalment`` in cents, and ``n_due``, the instalments due by ``as_of``."""
    usable = loans.where((F.col("principal_amount") > 0) & F.col("interest_rate").between(0, 100)
                         & (F.col("term_months") >= 1))
    day = F.lit(str(as_of)).cast("date")
    return (usable.withColumn("instalment", _cents(level_instalment(
                F.col("principal_amount"), F.col("interest_rate"), F.col("term_months"))))
            .where(F.col("instalment") > 0)
            .withColumn("n_due", F.least("term_months", _months_due(F.col("origination_date"), day)))
            .select("loan_id", "origination_date", "term_months", "principal_amount", "interest_rate",
                    "instalment", "n_due"))


def daily_payments(payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """``cents`` paid per loan and UTC day up to ``as_of``; only amounts above 0 count."""
    day = F.to_date("timestamp_utc")
    return (payments.where(F.col("loan_id").isNotNull() & (F.col("amount") > 0) & (day <= F.lit(str(as_of)).cast("date")))
            .groupBy("loan_id", day.alias("day")).agg(F.sum(_cents(F.col("amount"))).alias("cents")))


def instalment_ledger(loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """One row per instalment due by ``as_of``, with the first day on which all payments together cover it.

    Each day of payments covers the instalments between the totals before and
    after it, so no payment is compared with an instalment.
    """
    scheduled = scheduled_loans(loans, as_of)
    paid = daily_payments(payments, as_of).join(scheduled.select("loan_id", "instalment", "n_due"), "loan_id")
    total = F.sum("cents").over(Window.partitionBy("loan_id").orderBy("day"))
    covered = (paid.withColumn("_total", total)
               .withColumn("_to", F.least("n_due", F.expr("_total div instalment")))
               .withColumn("_from", F.expr("(_total - cents) div instalment") + 1)
               .where(F.col("_from") <= F.col("_to"))
               .select("loan_id", F.col("day").alias("paid_on"),
                       F.explode(F.sequence(F.col("_from").cast("int"), F.col("_to").cast("int"))).alias("instalment_no")))
    due = (scheduled.where(F.col("n_due") > 0)
           .select("*", F.explode(F.sequence(F.lit(1), "n_due")).alias("instalment_no"))
           .withColumn("due_date", F.add_months("origination_date", F.col("instalment_no"))))
    # Without the hint Spark would judge a side's size by its rows before the explode, and might send all of it to every task.
    return (due.join(covered.hint("merge"), ["loan_id", "instalment_no"], "left")
            .withColumn("days_late", F.datediff(F.coalesce("paid_on", F.lit(str(as_of)).cast("date")), "due_date"))
            .select("loan_id", "instalment_no", "due_date", (F.col("instalment") / 100).alias("instalment"),
                    "paid_on", "days_late"))


def month_end_states(loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The state of every loan at each month-end from its origination to ``as_of``.

    ``repaid`` once payments cover the whole term; else by the days since the
    oldest instalment that is due and not covered.
    """
    day = F.lit(str(as_of)).cast("date")
    scheduled = scheduled_loans(loans, as_of)
    monthly = (daily_payments(payments, as_of).join(scheduled.select("loan_id", "origination_date"), "loan_id")
               # What was paid before the first month-end counts there.
               .groupBy("loan_id", F.last_day(F.greatest("day", "origination_date")).alias("month_end"))
               .agg(F.sum("cents").alias("cents")))
    last = F.when(F.last_day(day) == day, day).otherwise(F.last_day(F.add_months(day, -1)))
    months = F.months_between(last, F.last_day("origination_date")).cast("int")
    ends = (scheduled.where(F.last_day("origination_date") <= last)
            .select("*", F.explode(F.sequence(F.lit(0), months)).alias("_month"))
            .withColumn("month_end", F.last_day(F.add_months(F.trunc("origination_date", "month"), F.col("_month")))))
    total = F.sum(F.coalesce("cents", F.lit(0))).over(Window.partitionBy("loan_id").orderBy("month_end"))
    oldest = F.add_months("origination_date", (F.least("term_months", F.col("_covered")) + 1).cast("int"))
    late = F.datediff("month_end", oldest)
    state = F.when(F.col("_covered") >= F.col("term_months"), REPAID)
    for most, name in STATES:
        state = state.when(late <= most, name)
    return (ends.join(monthly, ["loan_id", "month_end"], "left").withColumn("_total", total)
            .withColumn("_covered", F.expr("_total div instalment"))
            .select("loan_id", "month_end", state.otherwise(WORST).alias("state")))


def delinquency_roll_rates(loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """How many loans went from one state to another between two month-ends, and what share of the former that is."""
    by_month = Window.partitionBy("loan_id").orderBy("month_end")
    moves = (month_end_states(loans, payments, as_of)
             .withColumn("from_state", F.lag("state").over(by_month))
             .where(F.col("from_state") != REPAID)
             .groupBy("month_end", "from_state", F.col("state").alias("to_state")).agg(F.count(F.lit(1)).alias("loans")))
    # As many rows as there are months and pairs of states.
    all_from = F.sum("loans").over(Window.partitionBy("month_end", "from_state"))
    return (moves.withColumn("_all", all_from)
            .withColumn("roll_rate_pct", F.expr("(20000 * loans + _all) div (2 * _all)") / 100)
            .select("month_end", "from_state", "to_state", "loans", "roll_rate_pct"))


def loan_balances(loans: DataFrame, payments: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Opening balance, interest, payments and closing balance of each instalment period up to ``as_of``.

    Each period's interest is exact before it is rounded to cents, and the next
    period starts from the rounded balance. A loan's periods are worked out one
    after the other in an array, which has as many entries as months went by.
    Payments before the first due date belong to the first period, and those
    after the last due date of the term to the last.
    """
    scheduled = scheduled_loans(loans, as_of).where(F.col("n_due") > 0)
    period = F.least("term_months", _months_due(F.col("origination_date"), F.date_sub("day", 1)) + 1)
    paid = (daily_payments(payments, as_of)
            .join(scheduled.select("loan_id", "origination_date", "term_months", "n_due"), "loan_id")
            .withColumn("_period", period).where(F.col("_period") <= F.col("n_due"))
            .groupBy("loan_id", "_period").agg(F.sum("cents").alias("cents"))
            .groupBy("loan_id").agg(F.map_from_entries(F.collect_list(F.struct("_period", "cents"))).alias("_paid")))
    # A rate has at most nine decimals here; interest in cents is balance * rate / 1200, halves up.
    walked = F.expr("""
        aggregate(sequence(1, n_due),
                  struct(_principal AS balance,
                         cast(array() AS array<struct<n: int, opening: bigint, interest: bigint, paid: bigint>>) AS periods),
                  (a, n) -> struct(
                      a.balance + if(a.balance <= 0, 0L, (2 * (cast(a.balance AS decimal(20,0)) * _rate) + 1200) div 2400)
                                - coalesce(_paid[n], 0L) AS balance,
                      array_append(a.periods, named_struct(
                          'n', n, 'opening', a.balance,
                          'interest', if(a.balance <= 0, 0L, (2 * (cast(a.balance AS decimal(20,0)) * _rate) + 1200) div 2400),
                          'paid', coalesce(_paid[n], 0L))) AS periods))""")
    return (scheduled.join(paid, "loan_id", "left")
            .withColumn("_principal", _cents(F.col("principal_amount")))
            .withColumn("_rate", F.col("interest_rate").cast("decimal(12,9)"))
            .select("loan_id", "origination_date", F.explode(walked["periods"]).alias("p"))
            .select("loan_id", F.col("p.n").alias("instalment_no"),
                    F.add_months("origination_date", F.col("p.n")).alias("due_date"),
                    (F.col("p.opening") / 100).alias("opening_balance"), (F.col("p.interest") / 100).alias("interest"),
                    (F.col("p.paid") / 100).alias("paid"),
                    ((F.col("p.opening") + F.col("p.interest") - F.col("p.paid")) / 100).alias("closing_balance")))
