import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import dimensions
from quarry.operators.neighbors import centred_mean, with_neighbors
from quarry.operators.ranking import histogram_rank
from quarry.operators.relational import (join_row_counts, latest_per_key, membership, salted_join,
                                         subtract_keys)

T0 = dt.datetime(2024, 3, 4)


def _events(spark, n=400, seed=7):
    """Rows with one hot key holding about a third of them, and sparse hours."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 12)}"
        ts = T0 + dt.timedelta(minutes=rnd.choice([0, 1, 59, 60, 61, 600, 3000]) + rnd.randint(0, 5))
        rows.append((i, key, ts, rnd.randint(1, 50)))
    return spark.createDataFrame(rows, "id long, key string, ts timestamp, v long")


def test_neighbors_match_lag_lead(spark):
    df = _events(spark)
    w = Window.partitionBy("key").orderBy("ts", "id")
    want = df.select("id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                     F.avg("v").over(w.rowsBetween(-1, 1)).alias("m"))
    got = with_neighbors(df, "key", ["ts", "id"], "v", F.date_trunc("hour", "ts")).select(
        "id", F.col("_prev").alias("p"), F.col("_next").alias("n"), centred_mean("v").alias("m"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_histogram_rank_matches_window_rank(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, 10, 20, 20, 30, 40])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, s long")
    w = Window.partitionBy("g")
    want = df.select("id", F.rank().over(w.orderBy(F.desc_nulls_last("s"))).alias("r"),
                     F.row_number().over(w.orderBy(F.desc_nulls_last("s"), "id")).alias("rn"),
                     F.max("s").over(w).alias("mx"))
    got = histogram_rank(df, "g", "s", "id").select("id", "_rank", "_row_number", "_group_max")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("salts", [1, 2, 5, 8])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, salts, how):
    df = _events(spark)
    dims = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k2", "two"), ("zz", "unused")], "key string, d string")
    plain = df.join(dims, "key", how)
    salted = salted_join(df, dims, ["key"], salts, how)
    assert sorted(map(tuple, salted.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))


def test_salted_join_rejects_outer_kinds(spark):
    df = _events(spark)
    with pytest.raises(ValueError):
        salted_join(df, df, ["key"], 4, "full")


def test_join_row_counts_match_joins(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,), (4,)], "k long")
    b = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k long")
    got = {r["kind"]: r["rows"] for r in join_row_counts(a, b, "k").collect()}
    want = {kind: a.join(b, a["k"] == b["k"], how).count()
            for kind, how in [("inner", "inner"), ("left", "left"), ("right", "right"), ("full", "full"),
                              ("semi", "left_semi"), ("anti", "left_anti")]}
    want["cross"] = a.crossJoin(b).count()
    assert got == want


def test_latest_per_key_and_subtract(spark):
    df = _events(spark)
    w = Window.partitionBy("key").orderBy(F.desc("ts"), F.desc("id"))
    want = df.withColumn("r", F.row_number().over(w)).filter("r = 1").drop("r")
    got = latest_per_key(df, ["key"], ["ts", "id"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    drop = spark.createDataFrame([("hot",), (None,)], "key string")
    kept = subtract_keys(df, drop, ["key"])
    assert kept.count() == df.filter("key <> 'hot'").count()


def test_membership_equals_set_operations(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,)], "k long")
    b = spark.createDataFrame([(2,), (4,), (4,)], "k long")
    got = {(r["k"], r["membership"]) for r in membership(a, b, "k").collect()}
    both = {r[0] for r in a.intersect(b).collect()}
    a_only = {r[0] for r in a.subtract(b).collect()}
    b_only = {r[0] for r in b.subtract(a).collect()}
    assert got == {(k, "both") for k in both} | {(k, "a_only") for k in a_only} | {(k, "b_only") for k in b_only}


def _dim(spark):
    # Made-up dimension rows: key 1 changes city, 2 is unchanged, 3 has only a closed row, 4 is new.
    dim = spark.createDataFrame([
        (1, "ann", "oslo", dt.date(2020, 1, 1), dimensions.OPEN_END, "Y"),
        (2, "bob", None, dt.date(2020, 1, 1), dimensions.OPEN_END, "Y"),
        (3, "cy", "rome", dt.date(2019, 1, 1), dt.date(2020, 1, 1), "N"),
    ], "staff_id long, name string, city string, s_dt date, e_dt date, is_active string")
    changes = spark.createDataFrame([(1, "ann", "bergen"), (2, "bob", None), (3, "cy", "rome"), (4, "dee", "lyon")],
                                    "staff_id long, name string, city string")
    return dim, changes


def test_scd2_apply_invariants_and_idempotence(spark):
    dim, changes = _dim(spark)
    as_of = dt.date(2024, 4, 1)
    once = dimensions.scd2_apply(dim, changes, "staff_id", ["name", "city"], as_of)
    rows = once.collect()
    active = [r for r in rows if r["is_active"] == "Y"]
    assert sorted(r["staff_id"] for r in active) == [1, 2, 3, 4]
    by_key = {}
    for r in rows:
        by_key.setdefault(r["staff_id"], []).append((r["s_dt"], r["e_dt"]))
    for spans in by_key.values():
        spans.sort()
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    twice = dimensions.scd2_apply(once, changes, "staff_id", ["name", "city"], as_of)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, rows))
    status = {r["staff_id"]: r["status"] for r in dimensions.classify_changes(dim, changes, "staff_id",
                                                                               ["name", "city"]).collect()}
    assert status == {1: "changed", 2: "unchanged", 3: "new", 4: "new"}


def test_scd1_idempotent(spark):
    cur = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, name string, v long")
    ch = spark.createDataFrame([(1, None, 11, 1), (1, "late", 12, 2), (3, "c", 30, 1)],
                               "k long, name string, v long, seq long")
    once = dimensions.scd1_upsert(cur, ch, ["k"], ["name", "v"], ["seq"])
    assert sorted(map(tuple, once.collect())) == [(1, "late", 12), (2, "b", 20), (3, "c", 30)]
    twice = dimensions.scd1_upsert(once, ch, ["k"], ["name", "v"], ["seq"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_scd2_opens_one_version_per_key(spark):
    # Made-up dimension with two open rows for key 7, both differing from the change.
    dim = spark.createDataFrame([
        (7, "eve", "a", dt.date(2020, 1, 1), dimensions.OPEN_END, "Y"),
        (7, "eve", "b", dt.date(2021, 1, 1), dimensions.OPEN_END, "Y"),
    ], "staff_id long, name string, city string, s_dt date, e_dt date, is_active string")
    changes = spark.createDataFrame([(7, "eve", "c")], "staff_id long, name string, city string")
    rows = dimensions.scd2_apply(dim, changes, "staff_id", ["name", "city"], dt.date(2024, 4, 1)).collect()
    assert sum(1 for r in rows if r["is_active"] == "Y") == 1
    assert len(rows) == 3


def test_offset_values_match_lag_lead_with_nulls(spark):
    from quarry.operators.neighbors import with_offset_values
    rnd = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if rnd.random() < 0.4 else f"s{rnd.randint(0, 6)}"
        ts = T0 + dt.timedelta(hours=rnd.choice([0, 1, 2, 30, 31, 100, 240]), minutes=rnd.randint(0, 59))
        rows.append((i, key, ts, None if rnd.random() < 0.15 else rnd.randint(0, 200)))
    # Days holding a single reading of a series, between busier days.
    rows += [(1000 + d, "s1", T0 + dt.timedelta(days=20 + 2 * d), d) for d in range(5)]
    df = spark.createDataFrame(rows, "id long, key string, ts timestamp, t int")
    w = Window.partitionBy("key").orderBy("ts", "id")
    want = df.select("id", F.lag("t", 2, -1).over(w).alias("b"), F.lead("t", 2, -1).over(w).alias("a"))
    got = with_offset_values(df, ["key"], ["ts", "id"], "t", F.date_trunc("day", "ts"), 2, -1).select(
        "id", F.col("_back").alias("b"), F.col("_ahead").alias("a"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_histogram_range_counts_match_range_frames(spark):
    from quarry.operators.ranking import histogram_range_counts
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["x", "y"]), rnd.choice([None, 5, 10, 12, 20, 31, 40, 55])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, t int")
    w = Window.partitionBy("g").orderBy("t")
    nn = df.filter("t IS NOT NULL")
    want = nn.select("id", F.count("*").over(w.rangeBetween(-10, 20)).alias("near"),
                     F.count("*").over(w.rangeBetween(Window.unboundedPreceding, 20)).alias("upto"))
    got = histogram_range_counts(nn, ["g"], "t", {"near": (-10, 20), "upto": (None, 20)}).select("id", "near", "upto")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sessions_match_session_windows(spark):
    from quarry.operators.sessions import with_session_start
    df = _events(spark, n=600, seed=21)
    got = (with_session_start(df, "key", "ts", ["ts", "id"], 30 * 60, F.date_trunc("hour", "ts"))
           .groupBy("key", "_session_start").agg(F.count("*").alias("n")))
    gap = f"{30 * 60 * 1_000_000 - 1} microseconds"
    want = df.groupBy("key", F.session_window("ts", gap).alias("s")).agg(F.count("*").alias("n")) \
        .select("key", F.col("s.start").alias("_session_start"), "n")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
