"""Ranking within groups without holding a whole group in one task.

A window partitioned by a low-cardinality key (a department, a hot account)
sorts all of that key's rows in one task. Ranks only need, for each value, how
many rows of the group come before it, which a histogram of (group, value)
answers: the histogram is built with a map-side combined aggregate, has one row
per distinct value, and is ranked with a window over those few rows. Rows then
take their rank from the histogram by a join on (group, value); positions among
ties come from a window over the (group, value) tie groups only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram_rank(df: DataFrame, group: str | Sequence[str], value: str, tiebreak: str,
                   descending: bool = True) -> DataFrame:
    """Add ``_rank`` (ties share, gaps left), ``_row_number`` (ties by ``tiebreak``) and ``_group_max``.

    NULL values sort last and share the last rank, as ``rank()`` over
    ``desc_nulls_last``/``asc_nulls_last`` does.
    """
    groups = [group] if isinstance(group, str) else list(group)
    order: Column = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    hist = df.groupBy(*groups, value).agg(F.count("*").alias("_n"))
    by_group = Window.partitionBy(*groups)
    before = by_group.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        *[F.col(g).alias(f"_h_{g}") for g in groups], F.col(value).alias("_h_value"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias("_rank"),
        F.max(value).over(by_group).alias("_group_max"))
    cond = [df[g].eqNullSafe(ranked[f"_h_{g}"]) for g in groups] + [df[value].eqNullSafe(ranked["_h_value"])]
    ties = Window.partitionBy(*groups, value).orderBy(tiebreak)
    joined = df.join(ranked, cond).select(df["*"], "_rank", "_group_max")
    return joined.withColumn("_row_number", (F.col("_rank") + F.row_number().over(ties) - 1).cast("int"))


def histogram_range_counts(df: DataFrame, groups: Sequence[str], value: str,
                           frames: dict[str, tuple]) -> DataFrame:
    """Per row, how many rows of its group have a value within each ``frames`` range of its own.

    ``frames`` maps an output name to (lower, upper) offsets, ``None`` meaning
    unbounded. Counting runs over a histogram of (group, value), so a group's
    rows are never sorted in one task. NULL values are not counted.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*groups).orderBy(value)
    counted = hist.select(*groups, value, *[
        F.sum("_n").over(w.rangeBetween(Window.unboundedPreceding if lo is None else lo,
                                        Window.unboundedFollowing if hi is None else hi)).alias(name)
        for name, (lo, hi) in frames.items()])
    return df.join(counted, [*groups, value])
