"""The forecast of late instalments: held against what happened, and blind to what came later."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import staging
from ledgerlake.plans.forecast import late_payment_forecast
from ledgerlake.sources.raw import read_serviced_loans, read_serviced_payments


def test_forecast_beats_the_overall_share_and_never_looks_ahead(spark, data_root):
    d = str(data_root / "sf0.01")
    loans = staging.stg_loans(read_serviced_loans(spark, d)).cache()
    payments = staging.stg_payments(read_serviced_payments(spark, d)).cache()
    as_of = dt.date(2025, 7, 2)
    rows = {(r.loan_id, r.instalment_no): r for r in late_payment_forecast(loans, payments, as_of).collect()}
    assert all(0 <= r.probability <= 1 for r in rows.values())
    assert {(r.late is None) == (r.due_date > as_of - dt.timedelta(30)) for r in rows.values()} == {True}
    assert min(r.due_date for r in rows.values()) >= as_of - dt.timedelta(396)
    assert max(r.due_date for r in rows.values()) <= as_of + dt.timedelta(31)
    known = [r for r in rows.values() if r.late is not None]
    share = sum(r.late for r in known) / len(known)
    error = sum((r.probability - r.late) ** 2 for r in known)
    assert len(known) > 1000 and error < 0.6 * sum((share - r.late) ** 2 for r in known)

    # What is late follows from the ledger, which is open for what fell due just 30 days ago.
    ledger = {(r.loan_id, r.instalment_no): r.days_late for r in jobs.instalments.instalment_ledger(loans, payments, as_of).collect()}
    assert all(r.late == (ledger[key] > 30) for key, r in rows.items() if r.due_date < as_of - dt.timedelta(30))

    earlier = dt.date(2025, 3, 1)
    cut = payments.where(F.to_date("timestamp_utc") <= F.lit(earlier))
    before = {(r.loan_id, r.instalment_no): r.probability for r in late_payment_forecast(loans, cut, earlier).collect()}
    both = before.keys() & rows.keys()
    assert len(both) > 500 and all(abs(before[k] - rows[k].probability) < 1e-12 for k in both)


def test_no_instalments_are_sent_to_every_task(spark, capsys):
    loans = spark.range(9).selectExpr("cast(id AS string) AS loan_id", "date'2024-01-01' + cast(id AS int) AS origination_date",
                                      "12 AS term_months", "1000.0D AS principal_amount", "5.0D AS interest_rate")
    payments = loans.selectExpr("loan_id", "cast(origination_date AS timestamp_ntz) AS timestamp_utc", "90.0D AS amount")
    late_payment_forecast(loans, payments, dt.date(2024, 9, 1)).explain()
    # Only the rates are joined, which have a row per day and look.
    assert capsys.readouterr().out.count("Join") == 1
