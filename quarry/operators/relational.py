"""Keyed selection, joins and set comparisons, written to stay skew-safe at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple (last value wins).

    ``max_by`` over a struct of the whole row is an ordinary aggregate, so Spark
    combines it map-side before the shuffle and a hot key costs one row per task,
    not all of its rows in one task.
    """
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*df.columns), order).alias("_row"))
            .select("_row.*"))


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str], salts: int,
                how: str = "inner") -> DataFrame:
    """Join that spreads every key of the large ``left`` side over ``salts`` tasks.

    Each left row gets a deterministic salt from a hash of the whole row; the
    right side is replicated once per salt. Every left row meets exactly one copy
    of its matches, so the result equals the plain join for any ``salts >= 1``.
    Only inner and left joins qualify: an unmatched right row would appear once
    per salt in a right or full join.
    """
    if how not in ("inner", "left", "left_outer", "leftouter"):
        raise ValueError("salted_join supports inner and left joins only")
    if salts < 1:
        raise ValueError("salts must be at least 1")
    salted_left = left.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_left.join(salted_right, [*on, "_salt"], how).drop("_salt")


def subtract_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key never occurs in ``other``; survivors keep their repeats.

    Unlike ``subtract``/``exceptAll`` this removes every row of a matched key and
    keeps duplicates of the others. Keys compare null-safely.
    """
    distinct_keys = other.select(*keys).distinct()
    cond = [df[k].eqNullSafe(distinct_keys[k]) for k in keys]
    return df.join(distinct_keys, cond, "left_anti")


def membership(a: DataFrame, b: DataFrame, key: str, labels=("both", "a_only", "b_only")) -> DataFrame:
    """Label each distinct key of ``a`` union ``b``: in both, only in ``a`` or only in ``b``.

    One full outer join of the two distinct key sets replaces three set operations
    (intersect and two excepts), so the keys are shuffled once.
    """
    ka = a.select(key).distinct().withColumn("_in_a", F.lit(True))
    kb = b.select(key).distinct().withColumn("_in_b", F.lit(True))
    joined = ka.join(kb, key, "full")
    label = (F.when(F.col("_in_a") & F.col("_in_b"), labels[0])
             .when(F.col("_in_a"), labels[1]).otherwise(labels[2]))
    return joined.select(key, label.alias("membership"))


def join_row_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows each join kind would return, computed from per-key counts.

    No join is materialized: both sides are reduced to (key, rows) first, then a
    single full join of those counts gives inner, outer, semi and anti sizes;
    the cross size is the product of the side sizes. NULL keys never match.
    """
    lc = left.groupBy(key).agg(F.count("*").alias("l"))
    rc = right.groupBy(key).agg(F.count("*").alias("r"))
    j = lc.join(rc, lc[key] == rc[key], "full")
    matched = F.col("l").isNotNull() & F.col("r").isNotNull()

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0)).cast("bigint")

    sums = j.agg(
        total(F.when(matched, F.col("l") * F.col("r"))).alias("inner"),
        total(F.when(F.col("r").isNull(), F.col("l"))).alias("left_only"),
        total(F.when(F.col("l").isNull(), F.col("r"))).alias("right_only"),
        total(F.when(matched, F.col("l"))).alias("semi"),
        total(F.col("l")).alias("n_left"),
        total(F.col("r")).alias("n_right"))
    def kind(name: str, rows: Column) -> Column:
        return F.struct(F.lit(name).alias("kind"), rows.alias("rows"))

    kinds = F.array(
        kind("inner", F.col("inner")),
        kind("left", F.col("inner") + F.col("left_only")),
        kind("right", F.col("inner") + F.col("right_only")),
        kind("full", F.col("inner") + F.col("left_only") + F.col("right_only")),
        kind("semi", F.col("semi")),
        kind("anti", F.col("left_only")),
        kind("cross", F.col("n_left") * F.col("n_right")))
    return sums.select(F.inline(kinds))
