"""The history of the payment checks against staging everything again for each landing day."""

import datetime as dt

from pyspark.sql import functions as F

import brute
from ledgerlake import jobs
from ledgerlake.plans.quality_history import quality_history


def test_each_day_equals_staging_all_lines_landed_by_then(spark, data_root):
    d = str(data_root / "odd")
    loans = jobs.dim_loans(spark, d)
    known = {r.loan_id for r in loans.collect()}
    payments = jobs.ingest_payments(spark, d)
    some = payments.where(F.pmod(F.xxhash64("payment_id"), F.lit(40)) == 3).unionByName(payments.where("payment_id IS NULL"))
    # Made up: a payment far in the future, replaced later by a copy with a smaller text; and a day of nothing new.
    made = spark.createDataFrame(
        [("F1", "L1", "-5", "2030-01-01T00:00:00Z", None, None, "payments/dt=2016-02-01/a.jsonl", 1),
         ("F1", "L1", "5", "2016-01-05T00:00:00Z", None, None, "payments/dt=2018-03-01/a.jsonl", 1),
         ("F1", "L1", "5", "2016-01-05T00:00:00Z", None, None, "payments/dt=2018-03-02/a.jsonl", 1)], payments.schema)
    lines = some.unionByName(made)
    rows = [(dt.date.fromisoformat(r["source_file"].split("dt=")[1][:10]), r.asDict()) for r in lines.collect()]
    want, before = {}, {}
    for day in sorted({day for day, _ in rows}):
        staged, _ = brute.stage_payments([r for landed, r in rows if landed <= day])
        times = [p["timestamp_utc"].date() for p in staged.values() if p["timestamp_utc"]]
        nulls = int(None in staged)
        bad = sum(p["amount"] is not None and p["amount"] <= 0 for p in staged.values())
        orphans = sum(p["loan_id"] not in known for p in staged.values())
        checks = {"stg_payments_no_null_ids": (nulls, not nulls), "stg_payments_unique_ids": (nulls, not nulls),
                  "stg_payments_positive_amount": (bad, not bad),
                  "stg_payments_freshness": ((day - max(times)).days if times else None, bool(staged)),
                  "stg_payments_row_count": (len(staged), 10_000 <= len(staged) <= 500_000),
                  "fct_payments_referential_integrity": (orphans, True)}
        for name, (value, passed) in checks.items():
            want[day, name] = value, passed, not passed and before.get(name, True)
            before[name] = passed
    got = {(r.landing_date, r.check_name): (r.value, r.passed, r.alert) for r in quality_history(lines, loans).collect()}
    assert got == want and len(want) > 1000


def test_no_payments_have_no_history(spark, data_root):
    d = str(data_root / "odd")
    assert quality_history(jobs.ingest_payments(spark, d).limit(0), jobs.dim_loans(spark, d)).count() == 0
