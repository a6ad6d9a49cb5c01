from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.histogram_shards import shard_by_bytes
from quarry.llm.line_quality import words_of
from quarry.llm.pivotal_mix import choose_copies, mix
from tests.llm.texts import SCHEMA, documents


def check_shards(rows, shards, slack):
    slots, sizes = defaultdict(list), [0] * shards
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes) - min(sizes) <= slack


def test_shards_are_even_and_gapless(spark):
    rows = documents(5, 2000)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("old"))
    found = shard_by_bytes(df, shards=7, cell_rows=50).collect()
    assert sorted((r.doc_id, r.text) for r in found if r.text) == sorted(r[:2] for r in rows if r[1])
    check_shards(found, 7, 2 * max(len((r[1] or "").encode()) + 8 for r in rows) + 100)


def test_one_text_on_most_rows_is_divided(spark):
    rows = [(i, "the same text", "a") for i in range(3000)] + [(i, f"text {i}", "a") for i in range(3000, 3500)]
    check_shards(shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=5).collect(), 5, 300)


def test_sharding_odd_tables(spark):
    assert shard_by_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None), (1, "x", "a"), (1, "x", "a")]
    found = shard_by_bytes(spark.createDataFrame(rows, SCHEMA), shards=3).collect()
    assert len(found) == 3
    check_shards(found, 3, 20)


def targets(sizes, weights=(3, 1, 2), share=1.5, cap=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    result, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        part = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        full = {s for s in free if part[s] > cap * sizes[s]}
        if not full:
            return result | part
        for s in full:
            result[s] = cap * sizes[s]
            left -= result[s]
        free -= full
    return result


@pytest.mark.parametrize("leaf", [15, 100_000])
def test_mix_meets_targets(spark, leaf):
    rows = documents(8, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    size = F.size(words_of(F.col("text")))
    found = choose_copies(df, size, leaf_rows=leaf).collect()
    again = choose_copies(df.repartition(7), size, leaf_rows=leaf).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert len(found) == len(rows)
    total, taken, most = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        total[r.source] += r.size
        taken[r.source] += r.size * r.copies
        most[r.source] = max(most[r.source], r.size)
        assert 0 <= r.copies <= 2
    wanted = targets(total)
    for r in found:
        assert r.source_size == total[r.source]
        assert r.target == pytest.approx(wanted[r.source])
    for s in total:
        assert abs(taken[s] - wanted[s]) <= most[s]


def test_mixed_table_repeats_rows(spark):
    df = spark.createDataFrame(documents(9), SCHEMA)
    size = F.size(words_of(F.col("text")))
    copies = {r.doc_id: r.copies for r in choose_copies(df, size).collect() if r.copies}
    mixed = mix(df, size)
    assert mixed.columns == df.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies
    assert mix(df.limit(0), size).count() == 0
    odd = spark.createDataFrame([(None, None, None), (None, "a b", None), (None, "a b", None)], SCHEMA)
    assert mix(odd, size).where("text is not null").count() in (2, 4)
