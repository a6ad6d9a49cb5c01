"""Previous and next row values within a key, without holding a whole key in one task.

Rows are cut into (key, bucket) pieces, where the bucket is a coarse step of
the ordering (an hour of event time, say). Inside a piece, ``lag``/``lead`` give
the neighbours. At a piece's edges the neighbour lives in the previous or next
non-empty piece of the same key: a per-piece summary of first and last values
(a map-side combined aggregate) ranked by bucket provides it. Only the summary,
one row per non-empty piece, is windowed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Add ``_prev`` and ``_next``: ``value`` of the row before and after within ``key``.

    ``order`` must be a total order within the key and ``bucket`` must not
    decrease along it. Values must be non-null (NULL marks a missing neighbour).
    """
    pos = F.struct(*[F.col(c) for c in order])
    pieces = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    pieces = pieces.withColumns({"_lag": F.lag(value).over(inside), "_lead": F.lead(value).over(inside)})
    summary = (pieces.groupBy(key, "_bucket")
               .agg(F.min_by(value, pos).alias("_first"), F.max_by(value, pos).alias("_last")))
    along = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", F.lag("_last").over(along).alias("_before"),
                             F.lead("_first").over(along).alias("_after"))
    return (pieces.join(summary, [key, "_bucket"])
            .withColumns({"_prev": F.coalesce("_lag", "_before"), "_next": F.coalesce("_lead", "_after")})
            .drop("_bucket", "_lag", "_lead", "_before", "_after"))


def centred_mean(value: str) -> Column:
    """Mean of the previous, current and next values, fewer at the ends (after ``with_neighbors``)."""
    total = F.coalesce(F.col("_prev"), F.lit(0)) + F.col(value) + F.coalesce(F.col("_next"), F.lit(0))
    n = 1 + F.col("_prev").isNotNull().cast("int") + F.col("_next").isNotNull().cast("int")
    return total.cast("double") / n


def with_offset_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       bucket: Column, k: int, default) -> DataFrame:
    """Add ``_back`` and ``_ahead``: ``value`` k rows before and after within ``keys``.

    ``default`` stands in where no such row exists; a row that exists with a NULL
    value gives NULL. Rows are cut into (keys, bucket) pieces; inside a piece the
    offsets come from ``lag``/``lead``, across edges from the first and last ``k``
    values of up to ``k`` neighbouring pieces, carried by a per-piece summary.
    ``bucket`` must not decrease along ``order``.
    """
    pieces = df.withColumn("_bucket", bucket)
    piece = Window.partitionBy(*keys, "_bucket")
    inside = piece.orderBy(*order)
    boxed = F.struct(F.col(value).alias("v"))
    pieces = pieces.withColumns({
        "_i": F.row_number().over(inside), "_n": F.count("*").over(piece),
        "_lag": F.lag(boxed, k).over(inside), "_lead": F.lead(boxed, k).over(inside)})
    edges = (pieces.filter((F.col("_i") <= k) | (F.col("_i") > F.col("_n") - k))
             .groupBy(*keys, "_bucket")
             .agg(F.sort_array(F.collect_list(F.struct("_i", boxed.alias("b")))).alias("_e")))
    tail_start = F.greatest(F.size("_e") - F.lit(k) + 1, F.lit(1))
    edges = edges.select(*keys, "_bucket", F.transform(F.slice("_e", 1, k), lambda x: x["b"]).alias("_head"),
                         F.transform(F.slice("_e", tail_start, F.lit(k)), lambda x: x["b"]).alias("_tail"))
    along = Window.partitionBy(*keys).orderBy("_bucket")
    empty = F.array().cast("array<struct<v:" + dict(df.dtypes)[value] + ">>")
    before = F.concat(*[F.coalesce(F.lag("_tail", j).over(along), empty) for j in range(k, 0, -1)])
    after = F.concat(*[F.coalesce(F.lead("_head", j).over(along), empty) for j in range(1, k + 1)])
    edges = edges.select(*keys, "_bucket", before.alias("_before"), after.alias("_after"))
    joined = pieces.join(edges, [*keys, "_bucket"])
    back_pos = F.size("_before") - (F.lit(k) - F.col("_i"))
    ahead_pos = F.col("_i") + F.lit(k) - F.col("_n")
    back = F.when(F.col("_i") > k, F.col("_lag")).otherwise(
        F.when(back_pos >= 1, F.get(F.col("_before"), back_pos - 1)))
    ahead = F.when(F.col("_i") + k <= F.col("_n"), F.col("_lead")).otherwise(
        F.when(ahead_pos <= F.size("_after"), F.get(F.col("_after"), ahead_pos - 1)))
    return (joined.withColumns({
        "_back": F.when(back.isNull(), F.lit(default)).otherwise(back["v"]),
        "_ahead": F.when(ahead.isNull(), F.lit(default)).otherwise(ahead["v"])})
        .drop("_bucket", "_i", "_n", "_lag", "_lead", "_before", "_after"))
