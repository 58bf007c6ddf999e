"""The Spark jobs against the plain-Python model, over the odd table set and the smallest scale.

The odd set carries NULLs, repeated rows and repeated keys; every rule is
exercised on real landed rows, and the two implementations must agree row
for row.
"""

import math

import pytest

import brute
from landed import loan_rows
from ledgerlake import jobs

SETS = ["odd", "sf0.001"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    return v


def _same(spark_rows, model_rows, cols):
    a = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(r[c]) for c in cols) for r in model_rows), key=repr)
    assert len(a) == len(b)
    mism = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mism, mism[:5]


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_root):
    d = str(data_root / request.param)
    loans = loan_rows(jobs.ingest_loans(spark, d))
    pays = _rows(jobs.ingest_payments(spark, d))
    staged_l, rej_l = brute.stage_loans(loans)
    staged_p, rej_p = brute.stage_payments(pays)
    fact = brute.fct(staged_p, staged_l)
    return {"dir": d, "loans": loans, "pays": pays, "stg_l": staged_l, "rej_l": rej_l,
            "stg_p": staged_p, "rej_p": rej_p, "fct": fact}


def test_clean_columns(spark, case):
    got = _rows(jobs.clean_money(spark, case["dir"]))
    want = [{"source_file": r["source_file"], "line_number": r["line_number"],
             "principal_amount": brute.money(r["principal_amount"])} for r in case["loans"]]
    _same(got, want, ["source_file", "line_number", "principal_amount"])
    got = _rows(jobs.parse_dates(spark, case["dir"]))
    want = [{"source_file": r["source_file"], "line_number": r["line_number"],
             "origination_date": brute.parse_date(r["origination_date"])} for r in case["loans"]]
    _same(got, want, ["source_file", "line_number", "origination_date"])
    got = _rows(jobs.cast_loan_numbers(spark, case["dir"]))
    want = [{"source_file": r["source_file"], "line_number": r["line_number"],
             "interest_rate": brute.number(r["interest_rate"]),
             "term_months": brute.integer(r["term_months"])} for r in case["loans"]]
    _same(got, want, ["source_file", "line_number", "interest_rate", "term_months"])


def test_json_columns(spark, case):
    got = _rows(jobs.repair_json(spark, case["dir"]))
    want = []
    for r in case["loans"]:
        want.append({"source_file": r["source_file"], "line_number": r["line_number"],
                     "valid": brute.load_object(r["repaired"]) is not None})
    _same(got, want, ["source_file", "line_number", "valid"])
    got = _rows(jobs.extract_borrower_info(spark, case["dir"]))
    want = []
    for r in case["loans"]:
        obj = brute.load_object(r["repaired"])
        if obj is not None:
            want.append({"source_file": r["source_file"], "line_number": r["line_number"],
                         **brute.borrower(obj)})
    _same(got, want, ["source_file", "line_number", "credit_score", "employment", "annual_income",
                      "years_employed", "convertible"])


def test_payment_columns(spark, case):
    got = _rows(jobs.normalize_timestamps(spark, case["dir"]))
    want = []
    for r in case["pays"]:
        ts, ok = brute.utc_timestamp(r["timestamp"])
        want.append({"source_file": r["source_file"], "line_number": r["line_number"],
                     "timestamp_utc": ts, "parsed": ok})
    _same(got, want, ["source_file", "line_number", "timestamp_utc", "parsed"])
    got = _rows(jobs.flatten_payment_json(spark, case["dir"]))
    want = [{"source_file": r["source_file"], "line_number": r["line_number"],
             **brute.flatten(r["payment_method"], r["metadata"])} for r in case["pays"]]
    _same(got, want, ["source_file", "line_number", "payment_method_type", "payment_last_four",
                      "payment_bank", "source", "user_agent"])


STG_L = ["loan_id", "customer_id", "product_type", "principal_amount", "interest_rate",
         "term_months", "origination_date", "origination_channel", "status", "credit_score",
         "employment", "annual_income", "years_employed"]
STG_P = ["payment_id", "loan_id", "amount", "timestamp_utc", "payment_method_type",
         "payment_last_four", "payment_bank", "source", "user_agent"]


def test_stg_loans_and_rejects(spark, case):
    got = _rows(jobs.stg_loans(spark, case["dir"]))
    assert [c for c in got[0]] == STG_L
    _same(got, list(case["stg_l"].values()), STG_L)
    rej = _rows(jobs.loan_rejects(spark, case["dir"]))
    want = [dict(zip(["loan_id", "source_file", "line_number", "reject_reason"], r))
            for r in case["rej_l"]]
    _same(rej, want, ["loan_id", "source_file", "line_number", "reject_reason"])
    assert len(got) + len(rej) == len(case["loans"])


def test_stg_payments_and_rejects(spark, case):
    got = _rows(jobs.stg_payments(spark, case["dir"]))
    assert [c for c in got[0]] == STG_P
    _same(got, list(case["stg_p"].values()), STG_P)
    rej = _rows(jobs.payment_rejects(spark, case["dir"]))
    want = [dict(zip(["payment_id", "source_file", "line_number", "reject_reason"], r))
            for r in case["rej_p"]]
    _same(rej, want, ["payment_id", "source_file", "line_number", "reject_reason"])
    assert len(got) + len(rej) == len(case["pays"])


def test_dimensions_and_fact(spark, case):
    got = _rows(jobs.dim_customers(spark, case["dir"]))
    _same(got, list(brute.dim_customers(case["stg_l"]).values()),
          ["customer_id", "credit_score", "employment", "annual_income", "years_employed"])
    got = _rows(jobs.fct_payments(spark, case["dir"]))
    _same(got, list(case["fct"].values()),
          ["payment_id", "loan_id", "customer_id", "payment_date_key", "amount", "timestamp_utc"])
    got = _rows(jobs.dim_dates(spark, case["dir"]))
    cols = ["date_key", "date", "year", "quarter", "month", "day", "day_of_week"]
    want = [dict(zip(cols, r)) for r in brute.calendar_days(case["stg_l"], case["stg_p"])]
    _same(got, want, cols)


def test_gaps_and_delinquency(spark, case):
    gaps = brute.payment_gaps(case["fct"], case["stg_l"])
    cols = ["loan_id", "product_type", "payment_id", "timestamp_utc", "prev_payment", "days_since_prev"]
    got = _rows(jobs.payment_gaps(spark, case["dir"]))
    _same(got, [dict(zip(cols, g)) for g in gaps], cols)

    flags, per = brute.delinquency(gaps, case["stg_l"])
    got = _rows(jobs.loan_delinquency_flags(spark, case["dir"]))
    _same(got, [{"loan_id": k, "is_delinquent_30": v} for k, v in flags.items()],
          ["loan_id", "is_delinquent_30"])

    rpt = _rows(jobs.rpt_delinquency(spark, case["dir"]))
    want = [{"product_type": g, "total_loans": t, "delinquent_loans": d,
             "delinquency_rate_pct": round(d / t * 100 + 1e-9, 2)} for g, (t, d) in per.items()]
    _same(rpt, want, ["product_type", "total_loans", "delinquent_loans", "delinquency_rate_pct"])
    assert [r["product_type"] for r in rpt] == sorted(r["product_type"] for r in rpt)

    _, per_ch = brute.delinquency(gaps, case["stg_l"], lambda ln: ln["origination_channel"])
    ch = _rows(jobs.delinquency_rate_by_channel(spark, case["dir"]))
    _same(ch, [{"origination_channel": g, "total_loans": t, "delinquent_loans": d}
               for g, (t, d) in per_ch.items()],
          ["origination_channel", "total_loans", "delinquent_loans"])


def test_gap_quantiles_are_exact_ranks(spark, case):
    gaps = brute.payment_gaps(case["fct"], case["stg_l"])
    by = {}
    for g in gaps:
        if g[5] is not None:
            by.setdefault(g[1], []).append(g[5])
    got = {r["product_type"]: r for r in _rows(jobs.approx_payment_gap_quantiles(spark, case["dir"]))}
    assert set(got) == set(by)
    for prod, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[prod]["gap_count"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            rank = math.ceil(round(q * n, 9))
            assert got[prod][name] == vals[rank - 1]


def test_payments_outside_term(spark, case):
    want = []
    for p in case["fct"].values():
        ln = case["stg_l"].get(p["loan_id"]) if p["loan_id"] is not None else None
        if not ln or p["timestamp_utc"] is None or ln["term_months"] is None:
            continue
        pd_ = p["timestamp_utc"].date()
        mat = brute.add_months(ln["origination_date"], ln["term_months"])
        pos = ("before_origination" if pd_ < ln["origination_date"]
               else "after_maturity" if pd_ > mat else None)
        if pos:
            want.append({"payment_id": p["payment_id"], "maturity_date": mat, "position": pos})
    got = _rows(jobs.payments_outside_loan_term(spark, case["dir"]))
    _same(got, want, ["payment_id", "maturity_date", "position"])
