"""Staging: typed, deduplicated loans and payments, with every set-aside row and its reason.

Deduplication happens before validation: the first row of a key wins even
when it is unreadable, and later copies are rejected as duplicates.

``first_loans`` and ``first_payments`` give the winning row of each key, parsed,
with its file position and the reason if it can't be read. The staged tables are
the readable ones. The rejects are all other rows, and only the position of raw
rows is needed to tell these. A job that wants both should write the winning
rows once (``refresh_warehouse`` does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_origination_date, parse_utc_timestamp
from ledgerlake.functions.json import (
    borrower_columns,
    borrower_valid,
    flatten_metadata,
    flatten_payment_method,
    parse_borrower,
    parse_metadata,
    parse_payment_method,
    repair_json,
)
from ledgerlake.functions.text import (
    clean_money,
    normalize_category,
    parse_int,
    parse_number,
)
from ledgerlake.operators.dedup import first_per_key, nulls_last
from ledgerlake.plans import sql_fragments as sqlf
from ledgerlake.schemas import LOAN_TEXT_COLUMNS, STG_LOAN_COLUMNS, STG_PAYMENT_COLUMNS

POSITION = ["source_file", "line_number"]


# --------------------------------------------------------------------------- loans

def has_key(c: Column) -> Column:
    """True when a key is neither NULL nor empty text (not trimmed)."""
    return c.isNotNull() & (c != "")


def drop_missing_keys(df: DataFrame, key: str = "loan_id") -> DataFrame:
    """Rows whose key is neither NULL nor empty; padded keys are kept as they are."""
    return df.where(has_key(F.col(key)))


def first_seen_loans(raw: DataFrame) -> DataFrame:
    """First row per loan_id in file order, all columns unchanged."""
    first = first_per_key(drop_missing_keys(raw), "loan_id", [F.col("source_file"), F.col("line_number")],
                          [c for c in raw.columns if c != "loan_id"])
    return first.select(*raw.columns)


def parsed_loan_columns(df: DataFrame) -> DataFrame:
    """Add the parsed loan values and per-rule outcomes used by staging and upserts.

    Adds ``p_*`` parsed values and ``json_valid`` / ``fields_ok`` flags.
    """
    repaired = repair_json(F.col("borrower_info"))
    df = df.withColumn("_parsed_json", parse_borrower(repaired))
    b = borrower_columns(F.col("_parsed_json"))
    return (df
            .withColumn("p_principal", clean_money(F.col("principal_amount")))
            .withColumn("p_date", parse_origination_date(F.col("origination_date")))
            .withColumn("p_product", normalize_category(F.col("product_type")))
            .withColumn("json_valid", borrower_valid(F.col("_parsed_json")))
            .withColumn("p_rate", parse_number(F.col("interest_rate")))
            .withColumn("p_term", parse_int(F.col("term_months")))
            .withColumn("p_credit_score", b["credit_score"])
            .withColumn("p_employment", b["employment"])
            .withColumn("p_annual_income", b["annual_income"])
            .withColumn("p_years_employed", b["years_employed"])
            .withColumn("fields_ok", b["convertible"])
            .drop("_parsed_json"))


def loan_parse_reason() -> Column:
    """First failing parse rule of a parsed loan row, NULL when it parses."""
    return (F.when(F.col("p_principal").isNull(), "bad_principal")
            .when(F.col("p_date").isNull(), "bad_date")
            .when(F.col("product_missing"), "missing_product")
            .when(~F.col("json_valid"), "bad_borrower_json")
            .when(F.col("p_rate").isNull(), "bad_rate")
            .when(F.col("p_term").isNull(), "bad_term")
            .when(~F.col("fields_ok"), "bad_borrower_fields"))


def staged_loan_select() -> list[Column]:
    """The 13 staged loan columns from a parsed loan row."""
    return [
        F.col("loan_id"), F.col("customer_id"), F.col("p_product").alias("product_type"),
        F.col("p_principal").alias("principal_amount"), F.col("p_rate").alias("interest_rate"),
        F.col("p_term").alias("term_months"), F.col("p_date").alias("origination_date"),
        F.col("origination_channel"), F.col("status"),
        F.col("p_credit_score").alias("credit_score"), F.col("p_employment").alias("employment"),
        F.col("p_annual_income").alias("annual_income"),
        F.col("p_years_employed").alias("years_employed"),
    ]


def readable(first: DataFrame, columns: list[str]) -> DataFrame:
    """The staged rows among the winning ones."""
    return first.where(F.col("reject_reason").isNull()).select(*columns)


def rejected(lines: DataFrame, first: DataFrame, key: str, repeated: Column) -> DataFrame:
    """Every raw row but one copy of each staged one, with the first reason that applies.

    ``lines`` has a row per ``key`` and file position, and in ``copies`` how
    often it was delivered; ``first`` the winning rows. ``repeated`` is the
    reason of the others.
    """
    lines = lines.join(first.select(*POSITION, "reject_reason", F.lit(1).alias("_won")), POSITION, "left")
    others = F.array_repeat(repeated, (F.col("copies") - F.coalesce("_won", F.lit(0))).cast("int"))
    reasons = F.concat(others, F.array_compact(F.array("reject_reason")))
    return lines.select(key, *POSITION, F.explode(reasons).alias("reject_reason"))


def positions(raw: DataFrame, key: str) -> DataFrame:
    """How often each row was delivered, by its key and file position."""
    return raw.groupBy(key, *POSITION).agg(F.count(F.lit(1)).alias("copies"))


def first_loans(raw: DataFrame) -> DataFrame:
    """The first row in file order of each loan_id, typed, with its position and ``reject_reason``.

    Reasons, first that applies: bad_principal, bad_date, missing_product,
    bad_borrower_json, bad_rate, bad_term, bad_borrower_fields. Rows are parsed
    on the map side and the first row per loan_id is taken with one partially
    combined aggregate that carries the parsed values and the outcome.
    """
    parsed = (parsed_loan_columns(drop_missing_keys(raw))
              .withColumn("product_missing", F.col("product_type").isNull())
              .withColumn("reject_reason", loan_parse_reason())
              .select(*[c.alias(n) for c, n in zip(staged_loan_select(), STG_LOAN_COLUMNS)],
                      *POSITION, "reject_reason"))
    return first_per_key(parsed, "loan_id", [F.col(c) for c in POSITION],
                         [*STG_LOAN_COLUMNS[1:], *POSITION, "reject_reason"])


def stg_loans(raw: DataFrame) -> DataFrame:
    """Typed loans, one per loan_id: the first row in file order, when it parses."""
    return readable(first_loans(raw), STG_LOAN_COLUMNS)


def loan_rejects(raw: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Raw loan rows staging sets aside, each with the first reason that applies.

    missing_key and duplicate come before the reasons of ``first_loans``, which
    ``first`` has if it was stored before.
    """
    repeated = F.when(has_key(F.col("loan_id")), "duplicate").otherwise("missing_key")
    return rejected(positions(raw, "loan_id"), first_loans(raw) if first is None else first, "loan_id", repeated)


def conflicting_loan_duplicates(raw: DataFrame) -> DataFrame:
    """Loan ids delivered more than once with differing content, and the copy staging keeps."""
    cand = drop_missing_keys(raw)
    content = F.struct(*[F.col(c) for c in LOAN_TEXT_COLUMNS])
    out = cand.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("versions"),
        F.min(F.struct("source_file", "line_number")).alias("_k"))
    return (out.where(F.col("versions") > 1)
            .select("loan_id", "copies", "versions",
                    F.col("_k.source_file").alias("kept_file"),
                    F.col("_k.line_number").alias("kept_line")))


# ------------------------------------------------------------------------ payments

def payment_order() -> list[Column]:
    """Winner order within a payment_id: smallest timestamp text (NULL last), then file order."""
    return nulls_last(F.col("timestamp")) + [F.col("source_file"), F.col("line_number")]


def earliest_payment_per_id(raw: DataFrame) -> DataFrame:
    """One line per payment_id: smallest timestamp text, NULL last, ties by file order."""
    return earliest_lines(raw).select(*raw.columns)


def parsed_payment_columns(df: DataFrame) -> DataFrame:
    """Add ``p_amount``, ``timestamp_utc`` and the flattened method and metadata fields.

    Amount, time and both JSON texts are columns before anything is made of
    them, so each is read once per line.
    """
    read = df.withColumns({
        "p_amount": parse_number(F.col("amount")), "timestamp_utc": parse_utc_timestamp(F.col("timestamp")),
        "_parsed_method": parse_payment_method(F.col("payment_method")),
        "_parsed_metadata": parse_metadata(F.col("metadata"))})
    return read.withColumns({
        "amount_ok": F.col("amount").isNull() | F.col("p_amount").isNotNull(),
        "ts_ok": F.col("timestamp").isNull() | F.col("timestamp_utc").isNotNull(),
        **flatten_payment_method(F.col("payment_method"), F.col("_parsed_method")),
        **flatten_metadata(F.col("metadata"), F.col("_parsed_metadata")),
    }).drop("_parsed_method", "_parsed_metadata")


def payment_parse_reason() -> Column:
    return (F.when(~F.col("amount_ok"), "bad_amount")
            .when(~F.col("ts_ok"), "bad_timestamp"))


def staged_payment_select() -> list[Column]:
    return [F.col("payment_id"), F.col("loan_id"), F.col("p_amount").alias("amount"),
            *[F.col(c) for c in STG_PAYMENT_COLUMNS[3:]]]


def earliest_lines(lines: DataFrame, *within: str) -> DataFrame:
    """The line of each payment_id that staging keeps, with all its columns; one for each value of ``within``, if given."""
    keys = [*within, "payment_id"]
    return first_per_key(lines, keys, payment_order(), [c for c in lines.columns if c not in keys])


def parsed_payments(raw: DataFrame) -> DataFrame:
    """Every line, typed, with its timestamp text, position and ``reject_reason`` (bad_amount or bad_timestamp)."""
    return parsed_payment_columns(raw).select(
        *[c.alias(n) for c, n in zip(staged_payment_select(), STG_PAYMENT_COLUMNS)],
        "timestamp", *POSITION, payment_parse_reason().alias("reject_reason"))


def first_payments(raw: DataFrame) -> DataFrame:
    """The kept line of each payment_id, with the columns of ``parsed_payments``.

    Lines are parsed and their JSON flattened on the map side, so the raw JSON
    never crosses the one partially combined aggregate, where identical
    repeated lines collapse too.
    """
    return earliest_lines(parsed_payments(raw))


def stg_payments(raw: DataFrame) -> DataFrame:
    """Typed payments, one per payment_id, with UTC times and flattened JSON fields."""
    return readable(first_payments(raw), STG_PAYMENT_COLUMNS)


def payment_rejects(raw: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Raw payment lines staging sets aside, each with its reason; extra copies of a repeated line are duplicates.

    ``first`` has the rows of ``first_payments`` if they were stored before.
    """
    return rejected(positions(raw, "payment_id"), first_payments(raw) if first is None else first, "payment_id",
                    F.lit("duplicate"))


def conflicting_payment_duplicates(raw: DataFrame) -> DataFrame:
    """Payment ids delivered with differing content, with the timestamp text staging keeps."""
    content = F.struct(*[F.col(c) for c in
                         ["payment_id", "loan_id", "amount", "timestamp", "payment_method", "metadata"]])
    out = (raw.where(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("versions"),
        F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(payment_order())])).alias("_k")))
    return (out.where(F.col("versions") > 1)
            .select("payment_id", "copies", "versions", F.col("_k._o1").alias("kept_timestamp")))


# ------------------------------------------------------- reference SQL (DuckDB)

def _borrower_sql(obj: str, field: str, kind: str) -> tuple[str, str]:
    """(value, convertible) SQL of one borrower field of repaired JSON ``obj``."""
    j = sqlf.last_value(obj, field, as_text=False)
    s = sqlf.last_value(obj, field, as_text=True)
    present = f"({j} IS NOT NULL AND {j} <> 'null')"
    if kind == "text":
        return f"(CASE WHEN NOT {present} THEN NULL WHEN starts_with({j}, '\"') THEN {s} ELSE {j} END)", "true"
    num = (f"(CASE WHEN NOT {present} THEN NULL "
           f"WHEN starts_with({j}, '\"') THEN (CASE WHEN regexp_full_match({s}, {sqlf.q(sqlf.NUMBER)}) "
           f"THEN TRY_CAST({s} AS DOUBLE) END) "
           f"WHEN regexp_full_match({j}, {sqlf.q(sqlf.NUMBER)}) THEN TRY_CAST({j} AS DOUBLE) END)")
    if kind == "int":
        num = (f"(CASE WHEN round({num}) BETWEEN -2147483648 AND 2147483647 "
               f"THEN CAST(round({num}) AS INTEGER) END)")
    return num, f"(NOT {present} OR {num} IS NOT NULL)"


def _tagged_loans_sql(table: str = "loan_records", extra: str = "") -> str:
    rep = sqlf.repair_json("borrower_info")
    fields = {f: _borrower_sql("rep", f, k) for f, k in
              [("credit_score", "int"), ("employment", "text"), ("annual_income", "double"),
               ("years_employed", "int")]}
    conv = " AND ".join(ok for _, ok in fields.values())
    return f"""
WITH r AS (
  SELECT loan_id, customer_id, product_type, origination_channel, status, source_file, line_number,{extra}
         {sqlf.money('principal_amount')} AS p_principal,
         {sqlf.origination_date('origination_date')} AS p_date,
         lower({sqlf.trim('product_type')}) AS p_product,
         {sqlf.number('interest_rate')} AS p_rate,
         {sqlf.integer('term_months')} AS p_term,
         {rep} AS rep
  FROM {table}),
j AS (SELECT *, {sqlf.strict_object('rep')} AS json_ok FROM r),
b AS (
  SELECT *,
         CASE WHEN json_ok THEN {fields['credit_score'][0]} END AS p_credit_score,
         CASE WHEN json_ok THEN {fields['employment'][0]} END AS p_employment,
         CASE WHEN json_ok THEN {fields['annual_income'][0]} END AS p_annual_income,
         CASE WHEN json_ok THEN {fields['years_employed'][0]} END AS p_years_employed,
         CASE WHEN json_ok THEN {conv} ELSE false END AS fields_ok,
         CASE WHEN loan_id IS NULL OR loan_id = '' THEN NULL
              ELSE row_number() OVER (PARTITION BY loan_id ORDER BY source_file, line_number) END AS rn
  FROM j)
SELECT *,
       CASE WHEN loan_id IS NULL OR loan_id = '' THEN 'missing_key'
            WHEN rn > 1 THEN 'duplicate'
            WHEN p_principal IS NULL THEN 'bad_principal'
            WHEN p_date IS NULL THEN 'bad_date'
            WHEN product_type IS NULL THEN 'missing_product'
            WHEN NOT json_ok THEN 'bad_borrower_json'
            WHEN p_rate IS NULL THEN 'bad_rate'
            WHEN p_term IS NULL THEN 'bad_term'
            WHEN NOT fields_ok THEN 'bad_borrower_fields' END AS reject_reason
FROM b"""


def _tagged_payments_sql() -> str:
    def field(col: str, path: str) -> str:
        return f"CASE WHEN {col}_ok THEN json_extract_string({col}, {sqlf.q(path)}) END"

    return f"""
WITH p AS (
  SELECT *, {sqlf.trim('timestamp')} AS _t,
         {sqlf.strict_object('payment_method')} AS payment_method_ok,
         {sqlf.strict_object('metadata')} AS metadata_ok
  FROM payment_events),
g AS (SELECT *, {sqlf.timestamp_groups('_t')} AS _g FROM p),
r AS (
  SELECT payment_id, loan_id, source_file, line_number, timestamp,
         {sqlf.number('amount')} AS amount,
         (amount IS NULL OR {sqlf.is_number('amount')}) AS amount_ok,
         {sqlf.utc_from_groups('_t', '_g')} AS timestamp_utc,
         {field('payment_method', '$.type')} AS payment_method_type,
         {field('payment_method', '$.details.last_four')} AS payment_last_four,
         {field('payment_method', '$.details.bank')} AS payment_bank,
         {field('metadata', '$.source')} AS source,
         {field('metadata', '$.user_agent')} AS user_agent,
         row_number() OVER (PARTITION BY payment_id
                            ORDER BY timestamp IS NULL, timestamp, source_file, line_number) AS rn
  FROM g)
SELECT *,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN NOT amount_ok THEN 'bad_amount'
            WHEN timestamp IS NOT NULL AND timestamp_utc IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM r"""


TAGGED_LOANS_SQL = _tagged_loans_sql()
TAGGED_PAYMENTS_SQL = _tagged_payments_sql()

STG_LOANS_SQL = f"""
SELECT loan_id, customer_id, p_product AS product_type, p_principal AS principal_amount,
       p_rate AS interest_rate, p_term AS term_months, p_date AS origination_date,
       origination_channel, status, p_credit_score AS credit_score, p_employment AS employment,
       p_annual_income AS annual_income, p_years_employed AS years_employed
FROM ({TAGGED_LOANS_SQL}) t WHERE reject_reason IS NULL"""

LOAN_REJECTS_SQL = f"""
SELECT loan_id, source_file, line_number, reject_reason
FROM ({TAGGED_LOANS_SQL}) t WHERE reject_reason IS NOT NULL"""

STG_PAYMENTS_SQL = f"""
SELECT payment_id, loan_id, amount, timestamp_utc, payment_method_type, payment_last_four,
       payment_bank, source, user_agent
FROM ({TAGGED_PAYMENTS_SQL}) t WHERE reject_reason IS NULL"""

PAYMENT_REJECTS_SQL = f"""
SELECT payment_id, source_file, line_number, reject_reason
FROM ({TAGGED_PAYMENTS_SQL}) t WHERE reject_reason IS NOT NULL"""

FIRST_SEEN_LOANS_SQL = """
SELECT * FROM loan_records WHERE loan_id IS NOT NULL AND loan_id <> ''
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY source_file, line_number) = 1"""

DROP_MISSING_KEYS_SQL = "SELECT * FROM loan_records WHERE loan_id IS NOT NULL AND loan_id <> ''"

EARLIEST_PAYMENT_PER_ID_SQL = """
SELECT * FROM payment_events
QUALIFY row_number() OVER (PARTITION BY payment_id
                           ORDER BY timestamp IS NULL, timestamp, source_file, line_number) = 1"""

CONFLICTING_LOAN_DUPLICATES_SQL = """
SELECT loan_id, count(*) AS copies,
       count(DISTINCT row(loan_id, customer_id, product_type, principal_amount, interest_rate, term_months,
                          origination_date, origination_channel, status, borrower_info)) AS versions,
       min(source_file) FILTER (WHERE rn = 1) AS kept_file, min(line_number) FILTER (WHERE rn = 1) AS kept_line
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY source_file, line_number) AS rn
      FROM loan_records WHERE loan_id IS NOT NULL AND loan_id <> '')
GROUP BY loan_id HAVING versions > 1"""

CONFLICTING_PAYMENT_DUPLICATES_SQL = """
SELECT payment_id, count(*) AS copies,
       count(DISTINCT row(payment_id, loan_id, amount, timestamp, payment_method, metadata)) AS versions,
       min(timestamp) FILTER (WHERE rn = 1) AS kept_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id
                                   ORDER BY timestamp IS NULL, timestamp, source_file, line_number) AS rn
      FROM payment_events WHERE payment_id IS NOT NULL)
GROUP BY payment_id HAVING versions > 1"""

REJECT_SUMMARY_SQL = f"""
SELECT 'stg_loans' AS table_name, reject_reason, count(*) AS rejected_rows FROM ({LOAN_REJECTS_SQL}) GROUP BY 2
UNION ALL
SELECT 'stg_payments', reject_reason, count(*) FROM ({PAYMENT_REJECTS_SQL}) GROUP BY 2"""
