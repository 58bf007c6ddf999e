"""Written intermediate tables and the way texts go to numpy code and back."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.words import slices
from ledgerlake.sources.store import shared_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark drops an action's shuffle files as soon as the action ends."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    running the earlier steps again, and their shuffle files are freed.
    """
    spark = df.sparkSession
    path = f"{shared_work_dir(spark)}/llm-{uuid.uuid4().hex}/{name}"
    with _shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, columns: list[str], schema: str,
              work: Callable[[pa.RecordBatch], pa.RecordBatch | None], text: str = "text") -> DataFrame:
    """Run ``work`` over small batches of whole texts; ``columns`` are those that it reads.

    Workers outlive their tasks, so each batch's Arrow memory goes back to the system.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            out = work(batch)
            if out is not None and out.num_rows:
                yield out
            del batch, out
            pa.default_memory_pool().release_unused()

    return df.select(*columns).mapInArrow(run, schema)
