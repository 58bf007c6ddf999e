"""Top-1-per-key deduplication expressed as aggregations.

A ``row_number()`` window over the key would send every row of a key to one
task, and a single hot key (a retransmitting source, the NULL id group) would
make that task hold a large share of the table. Here the winner of each key is
found with ``min``/``max`` over a struct whose leading fields are the
ordering: Spark combines these partially on the map side, so at most one row
per key and map task crosses the shuffle, whatever the skew.

A caller that needs the losers too, for example to route them to a reject table,
keeps the winner's unique file position and joins on that, which is well spread
and never skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(c: Column) -> list[Column]:
    """Struct fields ordering ``c`` ascending with NULL after every value."""
    return [c.isNull(), c]


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                  keep: Sequence[str], largest: bool = False) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest (or largest).

    ``order`` must make a total order within each key for the result to be
    deterministic; ``keep`` names the columns carried from the winning row.
    A NULL key forms one group of its own.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in keep]
    agg = F.max if largest else F.min
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_w"))
    return best.select(*keys, *[F.col("_w")[c].alias(c) for c in keep if c not in keys])
