"""Versioned table storage for full refreshes.

Each refresh writes all of its tables under a new run directory
``<root>/runs/<run_id>/<table>`` and, only after every table is written,
records the run in ``<root>/_commits/<run_id>``. Readers resolve the newest
committed run, so a refresh stopped part way leaves the previous tables
readable, and no job ever reads and overwrites the same path. Running again
simply produces a new, complete run.

Old runs are kept; removing them is a retention decision left to the
operator of the warehouse.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return d.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique run identifier."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables of one warehouse root, written per run and published by a commit marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def run_path(self, run_id: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{name}"

    def write(self, df: DataFrame, run_id: str, name: str,
              partition_by: list[str] | None = None, observe: dict | None = None) -> int:
        """Write one table of a run and return its row count, observed during the write.

        ``observe`` maps names to further aggregate columns computed in the
        same pass; their values are left in ``last_observed``.
        """
        obs = Observation(f"{name}_{run_id}")
        extra = [c.alias(n) for n, c in (observe or {}).items()]
        w = df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.run_path(run_id, name))
        values = obs.get
        self.last_observed = {n: values[n] for n in (observe or {})}
        return int(values["rows"])

    def read(self, run_id: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.run_path(run_id, name))

    def commit(self, run_id: str) -> None:
        marker = self.spark.range(1).select(F.lit(run_id).alias("run_id"))
        marker.write.mode("overwrite").parquet(f"{self.root}/_commits/{run_id}")

    def latest_run(self) -> str | None:
        """Newest committed run, or None when nothing was committed yet."""
        try:
            commits = self.spark.read.parquet(f"{self.root}/_commits/*")
        except AnalysisException:
            return None
        row = commits.agg(F.max("run_id").alias("r")).first()
        return row["r"] if row else None

    def read_current(self, name: str) -> DataFrame:
        run_id = self.latest_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.read(run_id, name)
