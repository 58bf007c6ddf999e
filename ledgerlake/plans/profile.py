"""Profile of the raw sources: missing values, spread, casing, numbers and most frequent value of each column.

All columns of a table are turned into (column, value) rows and counted once.
Everything else comes from these counts, so one scan serves every column, and
the tests of a value run once per different value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.json import flatten_metadata, flatten_payment_method
from ledgerlake.functions.text import clean_money, normalize_category, trim_ws
from ledgerlake.schemas import LOAN_TEXT_COLUMNS, PAYMENT_TEXT_COLUMNS


def column_profile(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per text column with exact counts; every row counts, repeated ones too.

    Blank values are empty or only white space. ``distinct_normalized`` ignores
    casing and surrounding white space. Numbers are values that read as money.
    Of equally frequent values the smallest is the top one.
    """
    values = (rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                              for c in columns])).alias("v"))
              .groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n")))
    value, n = F.col("value"), F.col("n")
    judged = values.select("column_name", "value", "n", normalize_category(value).alias("normal"),
                           clean_money(value).alias("number"))
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value)))
    per_normal = judged.groupBy("column_name", "normal").agg(
        F.sum(n).alias("row_count"), F.sum(F.when(value.isNull(), n)).alias("null_count"),
        F.sum(F.when(trim_ws(value) == "", n)).alias("blank_count"), F.count(value).alias("distinct_count"),
        F.sum(F.when(F.col("number").isNotNull(), n)).alias("number_count"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"), top.alias("top"))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)

    found = per_normal.groupBy("column_name").agg(
        total("row_count"), total("null_count"), total("blank_count"), total("distinct_count"),
        F.count("normal").alias("distinct_normalized"), total("number_count"),
        F.min("min_number").alias("min_number"), F.max("max_number").alias("max_number"), F.min("top").alias("top"))
    # A table without rows has a profile too.
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = ["row_count", "null_count", "blank_count", "distinct_count", "distinct_normalized", "number_count"]
    return (names.join(found, "column_name", "left").na.fill(0, counts)
            .select("column_name", *counts, "min_number", "max_number", F.col("top.value").alias("top_value"),
                    F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")))


def source_profile(loan_records: DataFrame, payment_events: DataFrame) -> DataFrame:
    """Profile of the business columns of both raw sources and of the fields nested in payments."""
    nested = {**flatten_payment_method(F.col("payment_method")), **flatten_metadata(F.col("metadata"))}
    payments = payment_events.select(*PAYMENT_TEXT_COLUMNS, *[c.alias(name) for name, c in nested.items()])
    parts = [column_profile(rows, columns).withColumn("table_name", F.lit(table)) for table, rows, columns in [
        ("loan_records", loan_records, LOAN_TEXT_COLUMNS),
        ("payment_events", payments, [*PAYMENT_TEXT_COLUMNS, *nested])]]
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", *[c for c in out.columns if c != "table_name"])


def _source_profile_sql() -> str:
    from ledgerlake.plans import sql_fragments as sqlf
    from ledgerlake.plans.staging import TAGGED_PAYMENTS_SQL
    nested = ["payment_method_type", "payment_last_four", "payment_bank", "source", "user_agent"]
    parts = [f"SELECT 'loan_records' AS table_name, '{c}' AS column_name, {c} AS value FROM loan_records"
             for c in LOAN_TEXT_COLUMNS]
    parts += [f"SELECT 'payment_events', '{c}', CAST({c} AS VARCHAR) FROM payment_events" for c in PAYMENT_TEXT_COLUMNS]
    parts += [f"SELECT 'payment_events', '{c}', {c} FROM ({TAGGED_PAYMENTS_SQL}) t" for c in nested]
    return f"""
WITH v AS ({" UNION ALL ".join(parts)}),
judged AS (SELECT *, lower({sqlf.trim('value')}) AS normal, {sqlf.money('value')} AS number FROM v),
ranked AS (
  SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL
  GROUP BY table_name, column_name, value
  QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) = 1)
SELECT j.table_name, j.column_name, count(*) AS row_count, count(*) - count(j.value) AS null_count,
       count(*) FILTER (normal = '') AS blank_count, count(DISTINCT j.value) AS distinct_count,
       count(DISTINCT normal) AS distinct_normalized, count(number) AS number_count,
       min(number) AS min_number, max(number) AS max_number, any_value(r.value) AS top_value,
       coalesce(any_value(r.n), 0) AS top_count
FROM judged j LEFT JOIN ranked r ON j.table_name = r.table_name AND j.column_name = r.column_name
GROUP BY j.table_name, j.column_name"""


SOURCE_PROFILE_SQL = _source_profile_sql()
