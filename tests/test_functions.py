"""Column-cleaning rules on hand-written values, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import landing_date, parse_origination_date, parse_utc_timestamp
from ledgerlake.functions.json import (
    borrower_columns,
    borrower_valid,
    flatten_metadata,
    flatten_payment_method,
    parse_borrower,
    repair_json,
)
from ledgerlake.functions.text import clean_money, normalize_category, parse_int, parse_number
from ledgerlake.plans.staging import parsed_payments
from ledgerlake.schemas import RAW_PAYMENTS


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_clean_money(spark):
    values = ["32256.80", "$33,517.74", "15,451.43", "491402", "$1,593,770.84", "1.234,50",
              " 12.5\t", "-50", "0", "1e3", ".5", "N/A", "12d", "(500.00)", "1_000", "nan",
              "inf", "0x1p3", "", "$-", "USD 9999", "12.", None]
    got = _one_col(spark, values, clean_money)
    assert got == [32256.8, 33517.74, 15451.43, 491402.0, 1593770.84, 1.2345, 12.5, -50.0, 0.0,
                   1000.0, 0.5, None, None, None, None, None, None, None, None, None, None,
                   None, None]


def test_rate_and_term(spark):
    rates = _one_col(spark, ["7.25", " 7.25 ", "7.25%", "abc", "-1.5", "", None, "1,5"], parse_number)
    assert rates == [7.25, 7.25, None, None, -1.5, None, None, None]
    terms = _one_col(spark, ["360", "360 ", "-12", "+12", "12.0", "sixty", "", None,
                             "99999999999"], parse_int)
    assert terms == [360, 360, -12, 12, None, None, None, None, None]


def test_parse_dates(spark):
    values = ["2019-07-04", "4-jul-2019", "04-JUL-2019", "7/4/2019", "07/04/2019",
              " 2022-10-17\t", "02/30/2019", "2019/07/04", "July 4, 2019",
              "2019-07-04T00:00:00", "12-Jul-19", "2019-7-4", "31-Apr-2020", "", None]
    got = _one_col(spark, values, parse_origination_date)
    d = dt.date
    assert got == [d(2019, 7, 4), d(2019, 7, 4), d(2019, 7, 4), d(2019, 7, 4), d(2019, 7, 4),
                   d(2022, 10, 17), None, None, None, None, None, d(2019, 7, 4), None, None, None]


def test_normalize_category(spark):
    values = ["  Personal ", "AUTO", "\tmortgage\n", "Student ", "auto loan", "", "   ", None]
    got = _one_col(spark, values, normalize_category)
    assert got == ["personal", "auto", "mortgage", "student", "auto loan", "", "", None]


def test_repair_json_and_validity(spark):
    values = [
        '{"credit_score": 720, "employment": "salaried"}',
        '{"credit_score": 696, "annual_income": 158964,}',
        '{"credit_score": 700, "employment": "x"',
        '"credit_score": 683, "employment": "unemployed"}',
        '""credit_score"": 650, ""employment"": ""salaried""',
        "{'credit_score': 583}",
        '{"credit_score": 700} trailing',
        '{"employment": ""}',
        "   ",
        "",
        "{}",
        '{"credit_score": 796, "employment": "sal',
        '{"a": 1, "b": [1, 2,]}',
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = (df.select("i", repair_json(F.col("v")).alias("r"))
            .select("i", "r", borrower_valid(parse_borrower(F.col("r"))).alias("ok"))
            .orderBy("i").collect())
    repaired = [r["r"] for r in rows]
    valid = [r["ok"] for r in rows]
    assert repaired[1] == '{"credit_score": 696, "annual_income": 158964}'
    assert repaired[2] == '{"credit_score": 700, "employment": "x"}'
    assert repaired[3] == '{"credit_score": 683, "employment": "unemployed"}'
    assert repaired[4] == '{"credit_score": 650, "employment": "salaried"}'
    assert repaired[7] == '{"employment": "}'
    assert repaired[8] == "{}" and repaired[9] == "{}"
    assert repaired[13] is None
    assert valid == [True, True, True, True, True, False, False, False, True, True, True,
                     False, False, False]


def test_borrower_fields(spark):
    values = [
        '{"credit_score": 634.5, "employment": " Self_Employed ", "annual_income": 54518.25, '
        '"years_employed": 3}',
        '{"credit_score": "672", "annual_income": null}',
        '{"credit_score": 739, "credit_score": 699}',
        '{"annual_income": "81,237"}',
        '{"credit_score": true}',
        '{"years_employed": {"x": 1}}',
        '{"notes": "返済計画の見直し", "co_borrower": false}',
        '{"credit_score": -0.5, "years_employed": 1e10}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    b = borrower_columns(parse_borrower(repair_json(F.col("v"))))
    rows = df.select("i", *[c.alias(k) for k, c in b.items()]).orderBy("i").collect()
    assert tuple(rows[0][1:]) == (635, " Self_Employed ", 54518.25, 3, True)
    assert tuple(rows[1][1:]) == (672, None, None, None, True)
    assert rows[2]["credit_score"] == 699
    assert rows[3]["convertible"] is False and rows[3]["annual_income"] is None
    assert rows[4]["convertible"] is False
    assert rows[5]["convertible"] is False
    assert tuple(rows[6][1:]) == (None, None, None, None, True)
    assert rows[7]["credit_score"] == -1 and rows[7]["convertible"] is False


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_ignore_session_zone(spark, zone):
    values = ["2019-07-04T23:30:00-05:00", "2024-01-05T12:00:00Z", "2024-01-05 12:00:00",
              "2024-01-05T12:00:00.5+0530", "2024-01-05T12:00+01", "2024-01-05",
              "2024-03-10T02:30:00", "2024-01-05T12:00:00.1234567Z", "2024-02-30T00:00:00Z",
              "2024-01-05T24:00:00Z", "2024-01-05T12:00:60Z", "1704456000", "not-a-time",
              "01/05/2024 12:00", "", "  2024-01-05T12:00:00Z  ", None]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _one_col(spark, values, parse_utc_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    D = dt.datetime
    assert got == [D(2019, 7, 5, 4, 30), D(2024, 1, 5, 12), D(2024, 1, 5, 12),
                   D(2024, 1, 5, 6, 30, 0, 500000), D(2024, 1, 5, 11), D(2024, 1, 5),
                   D(2024, 3, 10, 2, 30), None, None, None, None, None, None, None, None,
                   D(2024, 1, 5, 12), None]


def test_flatten_payment_json(spark):
    rows = [
        ('{"type": "card ", "details": {"last_four": "0042", "bank": "Caf\\u00e9 \\"Union\\""}, '
         '"x": 1}', '{"source": "web", "user_agent": "Mozilla", "extra": true}'),
        ('{"type": "check", "details": {"last_four": null, "bank": null}}', None),
        ('{"type": "wire"}', '{"source": null}'),
        ('{"details": null}', "{}"),
        (None, '{"user_agent": "x"}'),
        ('{"details": {"type": 1, "last_four": 0.10, "bank": "1.5"}, "type" : 1.50}', '{"source": -2e3}'),
    ]
    df = spark.createDataFrame(rows, "pm string, md string")
    cols = {**flatten_payment_method(F.col("pm")), **flatten_metadata(F.col("md"))}
    got = [tuple(r) for r in df.select(*[c.alias(k) for k, c in cols.items()]).collect()]
    assert got == [
        ("card ", "0042", 'Café "Union"', "web", "Mozilla"),
        ("check", None, None, None, None),
        ("wire", None, None, None, None),
        (None, None, None, None, None),
        (None, None, None, None, "x"),
        ("1.50", "0.10", "1.5", "-2e3", None),
    ]


def test_only_one_whole_object_is_valid_json(spark):
    """Made-up borrower texts with something after the object."""
    cases = {'{"a":1}': True, '{"a":1}]}': False, '{"a":1}] [{"b":2}': False, '{"a":1},{"b":2}': False, "": True}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    got = rows.select("t", borrower_valid(parse_borrower(repair_json(F.col("t")))).alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in got} == cases
    score = spark.createDataFrame([('{"annual_income":"700\\n"}',), ('{"annual_income":"700"}',)], "t string")
    b = borrower_columns(parse_borrower(repair_json(F.col("t"))))
    assert [r[0] for r in score.select(b["annual_income"]).collect()] == [None, 700.0]


#: Made-up borrower texts and what repairing makes of them.
REPAIRED = {
    '{"a": 1}': '{"a": 1}',
    ' \t{"a": 1}\n': '{"a": 1}',
    '""a"": ""b""': '{"a": "b"}',
    '"a": 1}': '{"a": 1}',
    '{"a": 1': '{"a": 1}',
    '{"a": 1, }': '{"a": 1}',
    '{"a": {"b": 2,\n}, }': '{"a": {"b": 2}}',
    '{"a": 1,': '{"a": 1}',
    '{"a": 1,,}': '{"a": 1,}',
    '{"a": ""}': '{"a": "}',
    '{"a": "x, }"}': '{"a": "x}"}',
    '{"a": 1} more': '{"a": 1} more}',
    '""""': '{""}',
    '[1]': '{[1]}',
    '}': '{}',
    '': '{}',
    None: None,
}


def test_repaired_borrower_texts(spark):
    rows = spark.createDataFrame([(t,) for t in REPAIRED], "t string")
    assert {r.t: r.repaired for r in rows.select("t", repair_json(F.col("t")).alias("repaired")).collect()} == REPAIRED


def test_dates_are_taken_apart_once_per_use(spark, capsys):
    text = F.concat(F.lit("2024-01-"), F.col("id").cast("string"))
    for parse, patterns in ((parse_utc_timestamp, 1), (parse_origination_date, 3)):
        spark.range(5).where(parse(text).isNotNull()).explain()
        assert capsys.readouterr().out.count("regexp_replace(") == patterns


def test_landing_day_is_searched_once(spark, capsys):
    files = ["payments/dt=2024-02-29/a.jsonl", "payments/dt=2023-02-29/a.jsonl", "payments/a.jsonl", None]
    rows = spark.createDataFrame([(f,) for f in files], "f string").select(landing_date(F.col("f")).alias("day"))
    assert [r.day for r in rows.collect()] == [dt.date(2024, 2, 29), None, None, None]
    spark.range(5).select(landing_date(F.col("id").cast("string")).alias("day")).explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 1


def test_white_space_around_a_time_is_trimmed_once(spark, capsys):
    spark.range(5).select(parse_utc_timestamp(F.col("id").cast("string")).alias("t")).explain()
    assert capsys.readouterr().out.lower().count("trim(") == 1


def test_offsets_up_to_a_day_are_applied(spark):
    values = ["2024-01-02T00:00+23:59", "2024-01-02 00:00:30.5-2359", "2024-01-02T00:00Z"]
    assert _one_col(spark, values, parse_utc_timestamp) == [
        dt.datetime(2024, 1, 1, 0, 1), dt.datetime(2024, 1, 2, 23, 59, 30, 500000), dt.datetime(2024, 1, 2)]


def test_each_json_text_of_a_payment_is_parsed_once(spark):
    # Made-up payment line.
    line = ("P1", "L1", "7.50", "2024-01-05T10:00:00+0130", '{"type": "card", "details": {"last_four": "0042", "bank": "B"}}',
            '{"source": "web", "user_agent": "U"}', "a.jsonl", 1)
    parsed = parsed_payments(spark.createDataFrame(spark.sparkContext.parallelize([line]), RAW_PAYMENTS))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 2
    assert tuple(parsed.first()) == ("P1", "L1", 7.5, dt.datetime(2024, 1, 5, 8, 30), "card", "0042", "B", "web", "U",
                                     "2024-01-05T10:00:00+0130", "a.jsonl", 1, None)
