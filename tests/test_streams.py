"""Streams over landed files against batch results, with a stop, a late start and files delivered twice."""

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.streaming.incremental import IncrementalPaymentFact


def same(got, want):
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


@pytest.fixture()
def deliver(scratch):
    def run(stream, rows, parts):
        """Land the rows in parts that ignore their order, and run the stream to its end after each."""
        for part in parts:
            rows.where(F.pmod(F.xxhash64("source_file"), F.lit(3)).isin(part)).write.mode("append").parquet(f"{scratch}/landing")
            stream.start(f"{scratch}/landing").awaitTermination()
    return run


def test_payment_stream_and_monthly_fact(spark, data_root, scratch, deliver):
    d = str(data_root / "odd")
    payments = jobs.ingest_payments(spark, d)
    stream = IncrementalPaymentFact(spark, f"{scratch}/state", jobs.dim_loans(spark, d))
    deliver(stream, payments, [[0], [1, 2]])
    same(stream.staged(), jobs.stg_payments(spark, d))
    same(stream.rejects(), jobs.payment_rejects(spark, d))
    same(stream.fact(), jobs.fct_payments(spark, d))
    assert stream.fact().where("payment_month != year(timestamp_utc) * 100 + month(timestamp_utc)").count() == 0
    want = {r.day: (r.n, r.total) for r in jobs.stg_payments(spark, d).where("timestamp_utc IS NOT NULL")
            .groupBy(F.to_date("timestamp_utc").alias("day")).agg(F.count("*").alias("n"), F.sum("amount").alias("total")).collect()}
    got = {r.payment_date: (r.payment_count, r.total_amount) for r in stream.daily_totals().collect()}
    assert got.keys() == want.keys()
    assert all(got[d][0] == want[d][0] and got[d][1] == pytest.approx(want[d][1]) for d in want)

    # The same files again: the kept lines stay, and every further copy is a reject.
    before = stream.rejects().count()
    deliver(stream, payments, [[1]])
    again = payments.where(F.pmod(F.xxhash64("source_file"), F.lit(3)) == 1).count()
    same(stream.fact(), jobs.fct_payments(spark, d))
    assert stream.rejects().count() == before + again
