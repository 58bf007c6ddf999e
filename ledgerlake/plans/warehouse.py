"""The full-refresh job and its row accounting.

``refresh_warehouse`` reads the landed loan and payment rows whole and writes
every table of the warehouse: raw, staged, rejects, the star schema, the
delinquency report, the quality report and the stage metrics. Each table is
read back from storage before later steps use it, which cuts the lineage. The
winning row of each key is written once, parsed, for both the staged table and
its rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans import delinquency, quality, staging, star
from ledgerlake.schemas import STG_LOAN_COLUMNS, STG_PAYMENT_COLUMNS
from ledgerlake.sources.files import as_landed, read_loan_csv, read_payment_jsonl
from ledgerlake.sources.raw import ingest_loans, ingest_payments
from ledgerlake.sources.store import TableStore, new_run_id

WAREHOUSE_TABLES = [
    "raw_loans", "raw_payments", "stg_loans", "loan_rejects", "stg_payments", "payment_rejects",
    "dim_loans", "dim_customers", "dim_dates", "fct_payments", "rpt_delinquency",
    "quality_report", "stage_metrics",
]

STAGE_METRICS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
])


def _metric_rows(counts: dict[str, int], orphans: int) -> list[tuple[str, str, int]]:
    return [
        ("raw_loans", "row_count", counts["raw_loans"]),
        ("raw_payments", "row_count", counts["raw_payments"]),
        ("stg_loans", "rows_in", counts["raw_loans"]),
        ("stg_loans", "rows_out", counts["stg_loans"]),
        ("stg_loans", "rows_rejected", counts["raw_loans"] - counts["stg_loans"]),
        ("stg_payments", "rows_in", counts["raw_payments"]),
        ("stg_payments", "rows_out", counts["stg_payments"]),
        ("stg_payments", "rows_rejected", counts["raw_payments"] - counts["stg_payments"]),
        ("dim_loans", "row_count", counts["dim_loans"]),
        ("dim_customers", "row_count", counts["dim_customers"]),
        ("dim_dates", "row_count", counts["dim_dates"]),
        ("fct_payments", "row_count", counts["fct_payments"]),
        ("fct_payments", "orphan_payments", orphans),
        ("rpt_delinquency", "row_count", counts["rpt_delinquency"]),
    ]


def stage_metrics(raw_loans: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Row accounting computed from the inputs: one row per (table_name, metric).

    A union of one-row aggregates; ``refresh_warehouse`` records the same
    numbers while it writes, without extra scans.
    """
    stg_l = staging.stg_loans(raw_loans)
    stg_p = staging.stg_payments(raw_payments)
    dim_l = star.dim_loans(stg_l)
    fct = star.fct_payments(stg_p, dim_l)

    def cnt(df: DataFrame, table: str, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(
            F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), "value")

    def diff(a: DataFrame, b: DataFrame, table: str) -> DataFrame:
        x = a.agg(F.count(F.lit(1)).alias("a"))
        y = b.agg(F.count(F.lit(1)).alias("b"))
        return (x.unionByName(y, allowMissingColumns=True)
                .agg((F.sum("a") - F.sum("b")).cast("long").alias("value"))
                .select(F.lit(table).alias("table_name"), F.lit("rows_rejected").alias("metric"),
                        "value"))

    parts = [
        cnt(raw_loans, "raw_loans", "row_count"),
        cnt(raw_payments, "raw_payments", "row_count"),
        cnt(raw_loans, "stg_loans", "rows_in"),
        cnt(stg_l, "stg_loans", "rows_out"),
        diff(raw_loans, stg_l, "stg_loans"),
        cnt(raw_payments, "stg_payments", "rows_in"),
        cnt(stg_p, "stg_payments", "rows_out"),
        diff(raw_payments, stg_p, "stg_payments"),
        cnt(dim_l, "dim_loans", "row_count"),
        cnt(star.dim_customers(stg_l), "dim_customers", "row_count"),
        cnt(star.dim_dates(stg_l, stg_p), "dim_dates", "row_count"),
        cnt(fct, "fct_payments", "row_count"),
        cnt(fct.where(F.col("customer_id").isNull()), "fct_payments", "orphan_payments"),
        cnt(delinquency.rpt_delinquency(fct, dim_l), "rpt_delinquency", "row_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(spark: SparkSession, loan_records: DataFrame, payment_events: DataFrame,
                      root: str) -> DataFrame:
    """Rebuild every warehouse table from the landed rows and publish them as one run.

    Returns one row per written table with its row count. Failed quality
    checks are recorded in ``quality_report`` and never stop the run.
    """
    store = TableStore(spark, root)
    run = new_run_id()
    counts: dict[str, int] = {}

    def put(df: DataFrame, name: str) -> DataFrame:
        counts[name] = store.write(df, run, name)
        return store.read(run, name)

    raw_l = put(ingest_loans(loan_records), "raw_loans")
    raw_p = put(ingest_payments(payment_events), "raw_payments")

    def winners(df: DataFrame, name: str) -> DataFrame:
        store.write(df, run, name)
        return store.read(run, name)

    first_l = winners(staging.first_loans(raw_l), "_first_loans")
    stg_l = put(staging.readable(first_l, STG_LOAN_COLUMNS), "stg_loans")
    put(staging.loan_rejects(raw_l, first_l), "loan_rejects")

    first_p = winners(staging.first_payments(raw_p), "_first_payments")
    stg_p = put(staging.readable(first_p, STG_PAYMENT_COLUMNS), "stg_payments")
    put(staging.payment_rejects(raw_p, first_p), "payment_rejects")

    dim_l = put(star.dim_loans(stg_l), "dim_loans")
    put(star.dim_customers(stg_l), "dim_customers")
    put(star.dim_dates(stg_l, stg_p), "dim_dates")
    counts["fct_payments"] = store.write(
        star.fct_payments(stg_p, dim_l), run, "fct_payments",
        observe={"orphans": F.count_if(F.col("customer_id").isNull())})
    orphans = int(store.last_observed["orphans"])
    fct = store.read(run, "fct_payments")
    put(delinquency.rpt_delinquency(fct, dim_l), "rpt_delinquency")
    put(quality.quality_report(stg_l, stg_p, fct, dim_l), "quality_report")

    metrics = spark.createDataFrame(_metric_rows(counts, orphans), STAGE_METRICS_SCHEMA)
    put(metrics, "stage_metrics")
    store.commit(run)

    written = [(name, counts[name]) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(written, "table_name string, row_count long")


def refresh_from_files(spark: SparkSession, loan_csv: str | list[str], payment_jsonl: str | list[str],
                       root: str) -> DataFrame:
    """``refresh_warehouse`` straight from loan CSV files and payment JSON-lines files."""
    return refresh_warehouse(spark, as_landed(read_loan_csv(spark, loan_csv)),
                             as_landed(read_payment_jsonl(spark, payment_jsonl)), root)
