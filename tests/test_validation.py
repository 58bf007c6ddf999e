"""The contract for raw records on made-up loans and payments, each with one fault."""

from pyspark.sql import functions as F

from ledgerlake.plans.validation import payment_event_violations, quarantined_records, raw_schema_validation
from ledgerlake.schemas import RAW_LOANS, RAW_PAYMENTS

BORROWER = '{"credit_score": 700, "employment": "nurse", "annual_income": 50000, "years_employed": 3}'
LOAN = {"loan_id": "L0000000001", "customer_id": "C0000000001", "product_type": "auto", "principal_amount": "1000.00",
        "interest_rate": "5.5", "term_months": "12", "origination_date": "2024-02-29",
        "origination_channel": "online", "status": "active", "borrower_info": BORROWER, "source_file": "a.csv"}
PAYMENT = {"payment_id": "P000000000001", "loan_id": "L0000000001", "amount": "10.50", "timestamp": "2024-01-05T10:00:00Z",
           "payment_method": '{"type": "card", "details": {"last_four": "0042", "bank": "x"}}',
           "metadata": '{"source": "web", "user_agent": "x"}', "source_file": "a.jsonl"}

LOAN_FAULTS = [
    ({}, []),
    ({"loan_id": "L0000000001\n"}, ["loan_id:format"]),
    ({"customer_id": None}, ["customer_id:required"]),
    ({"term_months": "99999999999"}, ["term_months:range_12_360"]),
    ({"interest_rate": "100.5"}, ["interest_rate:range_0_100"]),
    ({"principal_amount": "$5"}, ["principal_amount:plain_amount"]),
    ({"principal_amount": "0"}, ["principal_amount:positive"]),
    ({"origination_date": "2023-02-29"}, ["origination_date:existing_date"]),
    ({"borrower_info": BORROWER + "]}"}, ["borrower_info:json_object"]),
    ({"borrower_info": BORROWER.replace("700", "900"), "status": "open"},
     ["borrower_info.credit_score:integer_300_850", "status:allowed_values"]),
]
PAYMENT_FAULTS = [
    ({}, []),
    ({"timestamp": "2024-01-05T10:00:00"}, ["timestamp:explicit_zone"]),
    ({"timestamp": "soon"}, ["timestamp:iso_8601"]),
    ({"payment_method": '{"type": "card", "details": {"last_four": "0042\\n"}}'},
     ["payment_method.details.last_four:four_digits"]),
    ({"metadata": "null"}, ["metadata:json_object"]),
]


def test_each_fault_is_reported_once(spark):
    def table(base, faults, schema):
        rows = [{**base, **fault, "line_number": i} for i, (fault, _) in enumerate(faults)]
        return spark.createDataFrame([tuple(row[name] for name in schema.fieldNames()) for row in rows], schema)

    found = quarantined_records(raw_schema_validation(table(LOAN, LOAN_FAULTS, RAW_LOANS),
                                                      table(PAYMENT, PAYMENT_FAULTS, RAW_PAYMENTS))).collect()
    got = {(row["source_file"], row["line_number"]): row["violations"] for row in found}
    assert got == {(file, i): expected for file, faults in (("a.csv", LOAN_FAULTS), ("a.jsonl", PAYMENT_FAULTS))
                   for i, (_, expected) in enumerate(faults) if expected}


def test_each_json_text_is_parsed_once(spark, capsys):
    def table(schema):
        return spark.range(5).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in schema.fields])

    raw_schema_validation(table(RAW_LOANS), table(RAW_PAYMENTS)).explain()
    assert capsys.readouterr().out.count("from_json(") == 3


def test_each_time_is_parsed_once(spark, capsys):
    payments = spark.range(5).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in RAW_PAYMENTS.fields])
    payment_event_violations(payments).explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1


def test_rules_are_worked_out_in_generated_code(spark, capsys):
    payments = spark.range(5).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in RAW_PAYMENTS.fields])
    payment_event_violations(payments).explain()
    assert "filter(array(" not in capsys.readouterr().out
