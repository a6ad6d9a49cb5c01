"""Dimension maintenance: type-1 upserts, type-2 history and incremental loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import latest_per_key

OPEN_END = dt.date(9999, 12, 31)


def scd1_upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str],
                replaced: Sequence[str], order_by: Sequence[str],
                stamp: tuple[str, str] | None = None) -> DataFrame:
    """Apply a change set by key without history.

    Duplicate change keys resolve to the greatest ``order_by``. A change replaces
    the ``replaced`` columns entirely, nulls included; ``stamp`` = (target, source)
    copies one more column (an update time). Current rows without a change stay
    as they are, unknown keys are added with the other columns NULL, nothing is
    deleted. One full outer join; applying the same changes again is a no-op.
    """
    latest = latest_per_key(changes, keys, order_by).withColumn("_present", F.lit(True))
    joined = current.alias("c").join(latest.alias("x"), list(keys), "full")
    has_change = F.col("x._present").isNotNull()
    out = []
    for name in current.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in replaced:
            out.append(F.when(has_change, F.col(f"x.{name}")).otherwise(F.col(f"c.{name}")).alias(name))
        elif stamp and name == stamp[0]:
            out.append(F.when(has_change, F.col(f"x.{stamp[1]}")).otherwise(F.col(f"c.{name}")).alias(name))
        else:
            out.append(F.col(f"c.{name}").alias(name))
    return joined.select(*out)


def scd2_initialize(df: DataFrame, as_of: dt.date, open_end: dt.date = OPEN_END) -> DataFrame:
    """Open a version for every row: start ``as_of``, open end, active flag 'Y'."""
    return df.withColumns({"s_dt": F.lit(as_of), "e_dt": F.lit(open_end), "is_active": F.lit("Y")})


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def classify_changes(dim: DataFrame, latest: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Label each changed key 'new', 'changed' or 'unchanged' against the open rows.

    ``latest`` holds one normalized change per key. A key without an open row
    (unknown, or only closed rows) is new. Attributes compare null-safely.
    """
    open_rows = dim.filter(F.col("is_active") == "Y").select(
        key, *[F.col(t).alias(f"_d_{t}") for t in tracked], F.lit(True).alias("_open"))
    j = latest.join(open_rows, key, "left")
    diff = None
    for t in tracked:
        d = _differs(F.col(t), F.col(f"_d_{t}"))
        diff = d if diff is None else (diff | d)
    status = (F.when(F.col("_open").isNull(), "new")
              .when(diff, "changed").otherwise("unchanged"))
    # A key with several open rows is unchanged if any of them matches.
    return (j.groupBy(key)
            .agg(F.min(F.when(status == "unchanged", 0).when(status == "changed", 1).otherwise(2))
                 .alias("_s"))
            .select(key, F.element_at(F.array(F.lit("unchanged"), F.lit("changed"), F.lit("new")),
                                      F.col("_s") + 1).alias("status")))


def scd2_apply(dim: DataFrame, latest: DataFrame, key: str, tracked: Sequence[str],
               as_of: dt.date, open_end: dt.date = OPEN_END) -> DataFrame:
    """Apply one normalized change per key to a type-2 dimension.

    Closed rows pass through. Each open row meets its key's change in one full
    outer join: unchanged or without a change it passes through; changed, it is
    closed at ``as_of`` and a new version opens at ``as_of``. A change whose key
    has no open row opens a version. Validity is [s_dt, e_dt).
    """
    attrs = [c for c in dim.columns if c not in (key, "s_dt", "e_dt", "is_active")]
    closed = dim.filter(~(F.col("is_active") == "Y") | F.col("is_active").isNull())
    open_rows = dim.filter(F.col("is_active") == "Y")
    d = open_rows.select(key, *[F.col(c).alias(f"_d_{c}") for c in attrs],
                         "s_dt", "e_dt", "is_active", F.lit(True).alias("_open"))
    x = latest.select(key, *[F.col(c).alias(f"_x_{c}") for c in attrs], F.lit(True).alias("_chg"))
    j = d.join(x, key, "full")
    diff = None
    for t in tracked:
        dd = _differs(F.col(f"_x_{t}"), F.col(f"_d_{t}"))
        diff = dd if diff is None else (diff | dd)
    is_open = F.col("_open").isNotNull()
    has_chg = F.col("_chg").isNotNull()
    changed = is_open & has_chg & diff
    opens_new = has_chg & (~is_open | diff)

    def row(src: str, s_dt, e_dt, flag) -> Column:
        return F.struct(*[F.col(f"{src}{c}").alias(c) for c in attrs],
                        s_dt.alias("s_dt"), e_dt.alias("e_dt"), flag.alias("is_active"))

    old = row("_d_", F.col("s_dt"),
              F.when(changed, F.lit(as_of)).otherwise(F.col("e_dt")),
              F.when(changed, F.lit("N")).otherwise(F.col("is_active")))
    new = row("_x_", F.lit(as_of), F.lit(open_end), F.lit("Y"))
    kept = j.filter(is_open).select(key, old.alias("v")).select(key, "v.*")
    # A key with several differing open rows still opens one version; the join
    # already partitions by key, so this de-duplication adds no shuffle.
    opened = (j.filter(opens_new).select(key, new.alias("v")).dropDuplicates([key])
              .select(key, "v.*"))
    return (closed.select(*dim.columns).unionByName(kept.select(*dim.columns))
            .unionByName(opened.select(*dim.columns)))


def high_water_mark(spark: SparkSession, target_path: str, column: str):
    """Greatest ``column`` in the target table (None when empty): one small aggregate."""
    return spark.read.parquet(target_path).agg(F.max(column)).first()[0]


def incremental_load(spark: SparkSession, source: DataFrame, target_path: str, column: str) -> DataFrame:
    """Append source rows past the target's high-water mark of ``column``; return them.

    The mark is read once, before writing, and the returned rows are defined by
    that literal, so they stay the rows of this run. A rerun with no newer
    source rows appends nothing.
    """
    mark = high_water_mark(spark, target_path, column)
    new_rows = source if mark is None else source.filter(F.col(column) > F.lit(mark))
    new_rows.write.mode("append").parquet(target_path)
    return new_rows
