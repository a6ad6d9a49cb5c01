"""Gap-based sessions per key without sorting a whole key in one task.

A row starts a new session when the previous row of its key is at least
``gap`` earlier. The previous time comes from ``with_neighbors`` over (key,
bucket) pieces. A row's session start is the latest session-opening time at or
before it: a running maximum inside its piece, combined with the maximum of the
earlier pieces of the key, taken from a one-row-per-piece summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.neighbors import with_neighbors


def with_session_start(df: DataFrame, key: str, time_col: str, order: Sequence[str], gap_seconds: int,
                       bucket: Column) -> DataFrame:
    """Add ``_session_start``: the time of the first row of the row's session."""
    micros = df.withColumn("_t", F.unix_micros(time_col))
    paired = with_neighbors(micros, key, order, "_t", bucket)
    opens = F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") >= F.lit(gap_seconds * 1_000_000))
    marked = paired.withColumns({"_open": F.when(opens, F.col("_t")), "_bucket": bucket})
    inside = (Window.partitionBy(key, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("_inside", F.max("_open").over(inside))
    pieces = marked.groupBy(key, "_bucket").agg(F.max("_open").alias("_piece_open"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(key, "_bucket", F.max("_piece_open").over(earlier).alias("_before"))
    start = F.coalesce(F.col("_inside"), F.col("_before"))
    return (marked.join(pieces, [key, "_bucket"])
            .withColumn("_session_start", F.timestamp_micros(start))
            .drop("_t", "_prev", "_next", "_open", "_bucket", "_inside", "_before"))
