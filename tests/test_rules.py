"""Edge cases of staging, delinquency, joins and upserts on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerlake.plans import delinquency, reports, schedule, staging, star
from ledgerlake.schemas import RAW_LOANS, RAW_PAYMENTS

GOOD_JSON = '{"credit_score": 700, "employment": "salaried", "annual_income": 50000, "years_employed": 3}'


def loan(lid, file="a.csv", line=2, **kw):
    row = dict(loan_id=lid, customer_id="C1", product_type="personal", principal_amount="1000",
               interest_rate="5", term_months="12", origination_date="2020-01-01",
               origination_channel="online", status="active", borrower_info=GOOD_JSON,
               source_file=file, line_number=line)
    row.update(kw)
    return tuple(row[f] for f in RAW_LOANS.fieldNames())


def payment(pid, lid, ts, file="p.jsonl", line=1, amount="10.00"):
    return (pid, lid, amount, ts, '{"type": "card", "details": {"last_four": "0001", "bank": "B"}}',
            None, file, line)


def test_first_copy_wins_even_when_unreadable(spark):
    raw = spark.createDataFrame([
        loan("L1", "b.csv", 5, principal_amount="N/A"),   # first in file order, unreadable
        loan("L1", "c.csv", 2),                             # later, readable: still a duplicate
        loan("L2", "a.csv", 9, status="closed"),
        loan("L2", "a.csv", 3),                             # earlier line of the same file wins
        loan(None, "a.csv", 4), loan("", "a.csv", 5), loan(" L3", "a.csv", 6),
        loan("L4", "a.csv", 7, origination_date=None),
        loan("L5", "a.csv", 8, product_type=None),
        loan("L6", "a.csv", 10, borrower_info='{"employment": ""}'),
        loan("L7", "a.csv", 11, interest_rate="7%"),
        loan("L8", "a.csv", 12, term_months="12.0"),
        loan("L9", "a.csv", 13, borrower_info='{"annual_income": "81,237"}'),
        loan("L10", "a.csv", 14, borrower_info="{}", product_type=" Auto\t"),
    ], RAW_LOANS)
    stg = {r["loan_id"]: r for r in staging.stg_loans(raw).collect()}
    assert set(stg) == {"L2", " L3", "L10"}
    assert stg["L2"]["status"] == "active"
    assert stg["L10"]["product_type"] == "auto" and stg["L10"]["credit_score"] is None
    rej = {(r["source_file"], r["line_number"]): r["reject_reason"]
           for r in staging.loan_rejects(raw).collect()}
    assert rej == {("b.csv", 5): "bad_principal", ("c.csv", 2): "duplicate",
                   ("a.csv", 9): "duplicate", ("a.csv", 4): "missing_key",
                   ("a.csv", 5): "missing_key", ("a.csv", 7): "bad_date",
                   ("a.csv", 8): "missing_product", ("a.csv", 10): "bad_borrower_json",
                   ("a.csv", 11): "bad_rate", ("a.csv", 12): "bad_term",
                   ("a.csv", 13): "bad_borrower_fields"}


def test_payment_dedup_by_text_and_null_ids(spark):
    raw = spark.createDataFrame([
        payment("P1", "L1", "2024-01-05T12:00:00Z", "d1", 1),
        payment("P1", "L1", "2024-01-05T10:00:00-05:00", "d2", 1),   # smaller text, later instant
        payment("P1", "L1", "2024-01-05T10:00:00-05:00", "d2", 1),   # the same line delivered twice
        payment(None, "L1", "2024-01-01T00:00:00Z", "d3", 1),
        payment(None, "L1", None, "d3", 2),
        payment("P2", "L1", None, "d4", 1),
        payment("P2", "L1", "garbage", "d4", 2),                      # kept (text beats NULL), unreadable
        payment("P3", "L1", "2024-01-01", "d5", 1, amount="$5"),
    ], RAW_PAYMENTS)
    stg = {r["payment_id"]: r for r in staging.stg_payments(raw).collect()}
    assert set(stg) == {"P1", None}
    assert stg["P1"]["timestamp_utc"] == dt.datetime(2024, 1, 5, 15, 0)
    rej = sorted((r["payment_id"] or "", r["source_file"], r["line_number"], r["reject_reason"])
                 for r in staging.payment_rejects(raw).collect())
    assert rej == [("", "d3", 2, "duplicate"), ("P1", "d1", 1, "duplicate"),
                   ("P1", "d2", 1, "duplicate"), ("P2", "d4", 1, "duplicate"),
                   ("P2", "d4", 2, "bad_timestamp"), ("P3", "d5", 1, "bad_amount")]


def _delinquency_case(spark):
    loans = spark.createDataFrame([
        loan("A", line=2), loan("B", line=3, product_type="auto"),
        loan("C", line=4, product_type="auto"), loan("D", line=5, status="closed"),
        loan("E", line=6, product_type="student"), loan("F", line=7, product_type="student"),
    ], RAW_LOANS)
    pays = spark.createDataFrame([
        # A: exactly 60 calendar days apart -> not delinquent
        payment("a1", "A", "2024-01-01T12:00:00Z", line=1), payment("a2", "A", "2024-03-01T12:00:00Z", line=2),
        # B: 61 calendar days but under 61 x 24 hours -> delinquent
        payment("b1", "B", "2024-01-01T23:59:00Z", line=3), payment("b2", "B", "2024-03-02T00:01:00Z", line=4),
        # C: one payment only -> not measured
        payment("c1", "C", "2024-01-01T00:00:00Z", line=5),
        # D: closed -> not measured
        payment("d1", "D", "2024-01-01T00:00:00Z", line=6), payment("d2", "D", "2024-12-01T00:00:00Z", line=7),
        # E: one timed and one untimed payment -> measured, no gap
        payment("e1", "E", "2024-01-01T00:00:00Z", line=8), payment("e2", "E", None, line=9),
        # F: only untimed payments -> not measured
        payment("f1", "F", None, line=10), payment("f2", "F", None, line=11),
    ], RAW_PAYMENTS)
    return star.dim_loans(staging.stg_loans(loans)), staging.stg_payments(pays)


def test_delinquency_thresholds(spark):
    dim, pays = _delinquency_case(spark)
    flags = {r["loan_id"]: r["is_delinquent_30"]
             for r in delinquency.loan_delinquency_flags(pays, dim).collect()}
    assert flags == {"A": 0, "B": 1, "E": 0}
    rpt = [tuple(r) for r in delinquency.rpt_delinquency(pays, dim).collect()]
    assert rpt == [("auto", 1, 1, 100.0), ("personal", 1, 0, 0.0), ("student", 1, 0, 0.0)]
    gaps = {r["payment_id"]: (r["prev_payment"], r["days_since_prev"])
            for r in delinquency.payment_gaps(pays, dim).collect()}
    assert gaps["a2"] == (dt.datetime(2024, 1, 1, 12), 60)
    assert gaps["b2"] == (dt.datetime(2024, 1, 1, 23, 59), 61)
    assert gaps["e2"] == (dt.datetime(2024, 1, 1), None)
    assert gaps["f1"] == (None, None) and gaps["f2"] == (None, None)
    assert "d1" not in gaps


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from ledgerlake.sources.raw import read_loan_records, read_payment_events
    d = str(data_root / "odd")
    loans, pays = read_loan_records(spark, d), read_payment_events(spark, d)

    def run(n):
        lr, pe = loans.repartition(n), pays.repartition(n)
        dim = star.dim_loans(staging.stg_loans(lr))
        return (sorted(map(tuple, delinquency.rpt_delinquency(staging.stg_payments(pe), dim).collect())),
                sorted(map(repr, staging.payment_rejects(pe).collect())))

    assert run(1) == run(7)


def test_terms_beyond_any_calendar(spark):
    """Made-up loans whose term no date can hold, and one whose instalment is next to nothing."""
    loans = spark.createDataFrame(
        [("long", 2000000000, 1000.0), ("negative", -2000000000, 1000.0), ("tiny", 12, 1e-300)],
        "loan_id string, term_months int, principal_amount double").selectExpr(
        "*", "'c' customer_id", "'auto' product_type", "'active' status", "5.0D interest_rate",
        "date'2020-01-31' origination_date")
    payments = loans.selectExpr("loan_id payment_id", "loan_id", "1e6D amount",
                                "timestamp_ntz'2022-03-01 00:00:00' timestamp_utc")
    outside = reports.payments_outside_loan_term(payments, loans).collect()
    assert sorted((r["loan_id"], r["position"], r["maturity_date"] is None) for r in outside) == [
        ("negative", "after_maturity", True), ("tiny", "after_maturity", False)]
    status = {r["loan_id"]: r for r in schedule.loan_schedule_status(loans, payments, "2022-06-30").collect()}
    assert sorted(status) == ["long", "tiny"]
    assert status["tiny"]["instalments_due"] == 12 and status["tiny"]["days_past_due"] == 0
    assert schedule.schedule_delinquency(loans, payments, "2022-06-30").count() == 1
    counted = schedule.customers_with_inconsistent_payments(loans, payments).first()
    assert (counted["payments"], counted["after_maturity"], counted["before_origination"]) == (3, 2, 0)
