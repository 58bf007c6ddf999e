"""Loan versions, payments as of their time, and payments against the schedule.

Each is compared with a plain-Python walk over the odd table set, and the
schedule also with loans made up for the test and worked out by hand.
"""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

import brute
from landed import loan_rows
from ledgerlake import jobs
from ledgerlake.plans import history, instalments, staging
from ledgerlake.schemas import RAW_LOAN_CHANGES, STG_LOAN_COLUMNS
from ledgerlake.sources.raw import read_loan_changes, read_serviced_loans, read_serviced_payments

COLUMNS = "loan_id string, principal_amount double, interest_rate double, term_months int, origination_date date"


def rows_of(df):
    return [r.asDict() for r in df.collect()]


# ------------------------------------------------------------------ history

def plain_history(loans, changes):
    versions = {loan: [(dt.datetime.min, row)] for loan, row in loans.items()}
    latest = {}
    for r in changes:
        staged, _ = brute.stage_loans([r])
        for loan, row in staged.items():
            key, place = (loan, r["at"]), (r["source_file"], r["line_number"])
            if key not in latest or place > latest[key][0]:
                latest[key] = place, row
    for (loan, at), (_, row) in latest.items():
        versions.setdefault(loan, []).append((at, row))
    found = {}
    for loan, rows in versions.items():
        kept = []
        for at, row in sorted(rows, key=lambda x: x[0]):
            if not kept or kept[-1][1] != row:
                kept.append((at, row))
        found[loan] = kept
    return found


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = str(data_root / "odd")
    loans, _ = brute.stage_loans(loan_rows(jobs.ingest_loans(spark, d)))
    changes = read_loan_changes(spark, d)
    utc = [dict(r, at=r["extracted_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)) for r in loan_rows(changes)]
    return d, plain_history(loans, utc)


def test_loan_history(spark, odd, scratch):
    d, want = odd
    got = defaultdict(dict)
    for r in rows_of(jobs.loan_history(spark, d, root=scratch)):
        got[r["loan_id"]][r["version"]] = r
    assert sorted(got) == sorted(want)
    assert max(map(len, want.values())) > 2
    for loan, versions in want.items():
        assert sorted(got[loan]) == list(range(1, len(versions) + 1))
        for i, (at, row) in enumerate(versions):
            r = got[loan][i + 1]
            assert {c: r[c] for c in STG_LOAN_COLUMNS} == row
            assert r["valid_from"] == (None if at == dt.datetime.min else at)
            assert r["valid_to"] == (versions[i + 1][0] if i + 1 < len(versions) else None)
            assert r["is_current"] == (i + 1 == len(versions))


def test_payment_loan_state(spark, odd):
    d, want = odd
    payments, _ = brute.stage_payments(rows_of(jobs.ingest_payments(spark, d)))
    got = {r["payment_id"]: r for r in rows_of(jobs.payment_loan_state(spark, d))}
    assert len(got) == len(payments)
    for number, p in payments.items():
        version = None
        for i, (at, row) in enumerate(want.get(p["loan_id"], [])):
            if p["timestamp_utc"] is not None and at <= p["timestamp_utc"]:
                version = i + 1, row
        r = got[number]
        assert r["version"] == (version and version[0])
        for c in ("customer_id", "product_type", "status"):
            assert r[c] == (version and version[1][c])


def test_late_and_repeated_changes_give_the_same_history(spark, data_root):
    d = str(data_root / "sf0.001")
    loans, changes = jobs.dim_loans(spark, d), read_loan_changes(spark, d)
    again = changes.unionByName(changes.where("line_number % 2 = 0")).orderBy(F.desc("source_file")).repartition(3)
    first, second = (sorted(map(repr, history.loan_history(loans, c).collect())) for c in (changes, again))
    assert first == second


def test_unreadable_changes_are_set_aside_once(spark):
    row = ("L1", "C1", "auto", "12x", "5", "12", "2024-01-01", "online", "active", "{}", "f", 2, dt.datetime(2025, 1, 1))
    changes = spark.createDataFrame([row, row], RAW_LOAN_CHANGES)
    assert [r.reject_reason for r in history.unreadable_changes(changes).collect()] == ["bad_principal"]
    assert history.loan_history(staging.stg_loans(changes.limit(0)), changes).count() == 0


# ------------------------------------------------------------------ schedule

def cents(x):
    return int((Decimal(repr(x)) * 100).quantize(0, ROUND_HALF_UP))


def plain_schedule(loans, payments, as_of):
    """Per loan with usable terms: row, instalment in cents, and cents paid by day."""
    paid = defaultdict(Counter)
    for p in payments.values():
        if p["loan_id"] and p["amount"] and p["amount"] > 0 and p["timestamp_utc"] and p["timestamp_utc"].date() <= as_of:
            paid[p["loan_id"]][p["timestamp_utc"].date()] += cents(p["amount"])
    found = {}
    for loan, r in loans.items():
        principal, rate, term = r["principal_amount"], r["interest_rate"], r["term_months"]
        if principal > 0 and 0 <= rate <= 100 and term >= 1:
            monthly = rate / 1200
            level = principal / term if rate == 0 else principal * monthly / -math.expm1(-term * math.log1p(monthly))
            if cents(level):
                found[loan] = r, cents(level), paid[loan]
    return found


@pytest.fixture(scope="module")
def serviced(spark, data_root):
    d = str(data_root / "odd")
    loans, _ = brute.stage_loans(loan_rows(read_serviced_loans(spark, d)))
    raw = rows_of(read_serviced_payments(spark, d))
    payments, _ = brute.stage_payments(raw)
    as_of = max(dt.date.fromisoformat(r["source_file"].split("dt=")[1][:10]) for r in raw)
    return d, plain_schedule(loans, payments, as_of), as_of


def test_instalment_ledger(spark, serviced, scratch):
    d, plan, as_of = serviced
    want = {}
    for loan, (r, level, paid) in plan.items():
        for k in range(1, r["term_months"] + 1):
            due = brute.add_months(r["origination_date"], k)
            if due > as_of:
                break
            total, on = 0, None
            for day in sorted(paid):
                total += paid[day]
                if total >= k * level:
                    on = day
                    break
            want[loan, k] = (due, level / 100, on, ((on or as_of) - due).days)
    got = {(r["loan_id"], r["instalment_no"]): (r["due_date"], r["instalment"], r["paid_on"], r["days_late"])
           for r in rows_of(jobs.instalment_ledger(spark, d, root=scratch))}
    assert got == want and len(want) > 1000


def test_delinquency_roll_rates(spark, serviced):
    d, plan, as_of = serviced
    moves = Counter()
    for r, level, paid in plan.values():
        before, end = None, r["origination_date"]
        while (end := brute.add_months(end.replace(day=1), 1) - dt.timedelta(1)) <= as_of:
            total = sum(n for day, n in paid.items() if day <= end)
            covered = total // level
            late = (end - brute.add_months(r["origination_date"], covered + 1)).days if covered < r["term_months"] else 0
            state = ("repaid" if covered >= r["term_months"] else "current" if late <= 30 else "late_31_60" if late <= 60
                     else "late_61_90" if late <= 90 else "late_over_90")
            if before not in (None, "repaid"):
                moves[end, before, state] += 1
            before, end = state, end + dt.timedelta(1)
    whole = Counter()
    for (end, before, _), n in moves.items():
        whole[end, before] += n
    want = {k: (n, float((Decimal(100 * n) / whole[k[:2]]).quantize(Decimal("0.01"), ROUND_HALF_UP))) for k, n in moves.items()}
    got = {(r["month_end"], r["from_state"], r["to_state"]): (r["loans"], r["roll_rate_pct"])
           for r in rows_of(jobs.delinquency_roll_rates(spark, d))}
    assert got == want and len({k[2] for k in want}) == 5


def test_loan_balances(spark, serviced, scratch):
    d, plan, as_of = serviced
    want = {}
    for loan, (r, _, paid) in plan.items():
        balance, before = cents(r["principal_amount"]), dt.date.min
        for k in range(1, r["term_months"] + 1):
            due = brute.add_months(r["origination_date"], k)
            if due > as_of:
                break
            interest = int((Decimal(balance) * Decimal(repr(r["interest_rate"])) / 1200).quantize(0, ROUND_HALF_UP)) \
                if balance > 0 else 0
            own = sum(n for day, n in paid.items() if before < day and (day <= due or k == r["term_months"]))
            closing = balance + interest - own
            want[loan, k] = (due, balance / 100, interest / 100, own / 100, closing / 100)
            balance, before = closing, due
    got = {(r["loan_id"], r["instalment_no"]): (r["due_date"], r["opening_balance"], r["interest"], r["paid"], r["closing_balance"])
           for r in rows_of(jobs.loan_balances(spark, d, root=scratch))}
    assert got == want and min(x[4] for x in want.values()) <= 0


def test_early_partial_and_missing_payments(spark):
    """Made up: 300 dollars over three months without interest, from the last day of January."""
    loans = spark.createDataFrame([("L", 300.0, 0.0, 3, dt.date(2024, 1, 31)), ("free", 0.001, 0.0, 3, dt.date(2024, 1, 31)),
                                   ("none", 300.0, 0.0, 3, dt.date(2024, 1, 31))], COLUMNS)
    paid = [("L", 50.0, dt.datetime(2024, 1, 5)), ("L", 50.0, dt.datetime(2024, 2, 10)), ("L", 99.99, dt.datetime(2024, 4, 1)),
            ("L", 0.01, dt.datetime(2024, 4, 20)), ("L", -70.0, dt.datetime(2024, 4, 21)), ("L", 500.0, dt.datetime(2024, 6, 1))]
    payments = spark.createDataFrame(paid, "loan_id string, amount double, timestamp_utc timestamp_ntz")
    ledger = {(r.loan_id, r.instalment_no): (r.due_date.isoformat(), r.paid_on and r.paid_on.isoformat(), r.days_late)
              for r in instalments.instalment_ledger(loans, payments, "2024-05-31").collect()}
    assert ledger == {("L", 1): ("2024-02-29", "2024-02-10", -19), ("L", 2): ("2024-03-31", "2024-04-20", 20),
                      ("L", 3): ("2024-04-30", None, 31), ("none", 1): ("2024-02-29", None, 92),
                      ("none", 2): ("2024-03-31", None, 61), ("none", 3): ("2024-04-30", None, 31)}
    states = {(r.loan_id, r.month_end.isoformat()): r.state
              for r in instalments.month_end_states(loans, payments, "2024-06-30").collect()}
    assert [states["L", d] for d in ("2024-01-31", "2024-04-30", "2024-05-31", "2024-06-30")] == [
        "current", "current", "late_31_60", "repaid"]
    assert [states["none", d] for d in ("2024-03-31", "2024-04-30", "2024-05-31")] == ["late_31_60", "late_61_90", "late_over_90"]
