"""Which labelled documents a text classifier learns from, and how its result is reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of a bounded sample of ``labels`` (doc_id, label) outside the held-out fifth.

    At most ``rows`` documents of each label with ``tune`` false, to count or
    fit on, and at most ``rows`` of all labels as they come with ``tune``
    true, to calibrate on. The choice depends on doc_id alone.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("label").isNotNull() & ~held_out())
    fit = known.where(F.pmod(order, F.lit(4)) != 0)
    parts = [fit.where(F.col("label") == row.label).orderBy(order).limit(rows).withColumn("tune", F.lit(False))
             for row in known.select("label").distinct().orderBy("label").collect()]
    chosen = known.where(F.pmod(order, F.lit(4)) == 0).orderBy(order).limit(rows).withColumn("tune", F.lit(True))
    for part in parts:
        chosen = chosen.unionByName(part)
    # At most rows * (labels + 1) short rows, so the documents stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
