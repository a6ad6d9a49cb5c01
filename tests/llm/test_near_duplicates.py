import pytest

from quarry.llm.components import connected_components
from quarry.llm.shingle_join import near_duplicates
from tests.llm.texts import SCHEMA, documents, words


def shingles(text):
    own = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words(text)]
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def groups(rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                common = len(sets[a] & sets[b])
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {(i, len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_equal_all_pairs(spark, seed):
    rows = documents(seed)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {tuple(r) for r in found.collect()} == groups(rows)


def test_large_group_around_one_text(spark):
    base = [f"b{i}" for i in range(150)]
    rows = [(500, " ".join(base), "a")]
    for i in range(200):  # each copy differs from the base in two places and is unlike most other copies
        copy = list(base)
        copy[(7 * i) % 150], copy[(11 * i + 40) % 150] = f"x{i}", f"y{i}"
        rows.append((i, " ".join(copy), "a"))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in found.collect()} == groups(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "x"), (3, "a b c d e f", "x"), (3, "a b c d e f", "x"), (9, "A b c d e f", "x")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(str, found.collect())) == sorted(map(str, [
        found.collect()[0].__class__(doc_id=i, n_shingles=2, component_id=c) for i, c in [(None, None), (3, 3), (3, 3), (9, 3)]]))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 140)}
