"""The full refresh: every table written, counts consistent, reruns identical."""

import json

from ledgerlake import jobs
from ledgerlake.plans.warehouse import WAREHOUSE_TABLES, refresh_from_files
from ledgerlake.schemas import LOAN_TEXT_COLUMNS
from ledgerlake.sources.store import TableStore


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_refresh_writes_every_table_and_reruns_identically(spark, data_root, scratch):
    d = str(data_root / "sf0.001")
    first = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(spark, d, root=scratch).collect()}
    assert list(first) == WAREHOUSE_TABLES
    store = TableStore(spark, scratch)
    run1 = store.latest_run()

    for name in ["stg_loans", "stg_payments", "dim_loans", "dim_customers", "fct_payments",
                 "rpt_delinquency", "loan_rejects", "payment_rejects", "dim_dates", "quality_report"]:
        stored = store.read(run1, name)
        assert stored.count() == first[name], name
        assert _rows(stored) == _rows(getattr(jobs, name)(spark, d)), name

    assert first["stg_loans"] + first["loan_rejects"] == first["raw_loans"]
    assert first["stg_payments"] + first["payment_rejects"] == first["raw_payments"]
    assert first["fct_payments"] == first["stg_payments"]
    metrics = {(r["table_name"], r["metric"]): r["value"] for r in store.read(run1, "stage_metrics").collect()}
    assert metrics == {(r["table_name"], r["metric"]): r["value"]
                       for r in jobs.stage_metrics(spark, d).collect()}

    second = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(spark, d, root=scratch).collect()}
    run2 = store.latest_run()
    assert run2 > run1 and second == first
    for name in WAREHOUSE_TABLES:
        assert _rows(store.read(run1, name)) == _rows(store.read(run2, name)), name
    assert _rows(store.read_current("rpt_delinquency")) == _rows(store.read(run2, "rpt_delinquency"))


def test_uncommitted_run_is_not_visible(spark, data_root, scratch):
    d = str(data_root / "sf0.001")
    jobs.refresh_warehouse(spark, d, root=scratch)
    store = TableStore(spark, scratch)
    committed = store.latest_run()
    # A run that wrote a table but never committed (as if stopped part way).
    store.write(jobs.stg_loans(spark, d).limit(1), "99999999T999999999999-stopped", "stg_loans")
    assert store.latest_run() == committed
    assert store.read_current("stg_loans").count() == jobs.stg_loans(spark, d).count()


def test_refresh_from_one_loan_csv_and_one_payment_file(spark, tmp_path):
    """Made-up loans and payments, from files to all tables."""
    borrower = '"{""credit_score"": 700, ""employment"": ""nurse"", ""annual_income"": 50000, ""years_employed"": 3}"'
    loans = [f"L1,C1,personal,1000,5,12,2024-01-01,online,active,{borrower}",
             f"L1,C1,personal,9999,5,12,2024-01-01,online,active,{borrower}",
             f"L2,C2,spaceship,-5,150,12,2024-01-01,branch,active,{borrower}"]
    (tmp_path / "loans.csv").write_text("\n".join([",".join(LOAN_TEXT_COLUMNS), *loans]) + "\n")
    payments = [("P1", "L1", "2024-01-10T00:00:00Z"), ("P2", "L1", "2024-05-10T00:00:00Z"),
                ("P3", "L9", "2024-01-10T00:00:00Z"), ("P3", "L9", "2024-01-11T00:00:00Z")]
    (tmp_path / "payments.jsonl").write_text("".join(
        json.dumps({"payment_id": p, "loan_id": loan, "amount": 10.5, "timestamp": t}) + "\n" for p, loan, t in payments))
    root = str(tmp_path / "warehouse")
    counts = {r["table_name"]: r["row_count"] for r in refresh_from_files(
        spark, str(tmp_path / "loans.csv"), str(tmp_path / "payments.jsonl"), root).collect()}
    assert list(counts) == WAREHOUSE_TABLES
    assert (counts["raw_loans"], counts["stg_loans"], counts["loan_rejects"]) == (3, 2, 1)
    assert (counts["raw_payments"], counts["fct_payments"], counts["payment_rejects"]) == (4, 3, 1)

    store = TableStore(spark, root)
    kept = {r["loan_id"]: r["principal_amount"] for r in store.read_current("stg_loans").collect()}
    assert kept == {"L1": 1000.0, "L2": -5.0}
    rejects = [(r["payment_id"], r["line_number"], r["reject_reason"]) for r in store.read_current("payment_rejects").collect()]
    assert rejects == [("P3", 4, "duplicate")]
    report = {r["check_name"]: r for r in store.read_current("quality_report").collect()}
    assert len(report) == 13
    assert {name: report[name]["passed"] for name in (
        "stg_loans_no_null_ids", "stg_loans_unique_ids", "stg_loans_positive_principal",
        "stg_loans_valid_interest_rate", "stg_loans_valid_product_type", "stg_payments_no_null_ids",
        "stg_payments_unique_ids", "stg_payments_positive_amount")} == {
        "stg_loans_no_null_ids": True, "stg_loans_unique_ids": True, "stg_loans_positive_principal": False,
        "stg_loans_valid_interest_rate": False, "stg_loans_valid_product_type": False,
        "stg_payments_no_null_ids": True, "stg_payments_unique_ids": True, "stg_payments_positive_amount": True}
    assert report["stg_loans_positive_principal"]["metrics"] == "non_positive_count=1"
    assert report["stg_loans_valid_interest_rate"]["metrics"] == "out_of_range_count=1"
