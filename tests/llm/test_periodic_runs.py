import random

import pytest

from quarry.llm.periodic_runs import find_runs
from tests.llm.texts import SCHEMA, documents, words


def runs(own, shortest=6, times=4):
    """Every stretch with a smallest period, by trying all periods at all places."""
    found = {}
    for period in range(1, len(own) // times + 1):
        start = 0
        while start + period < len(own):
            end = start
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            length = end - start + period
            if length >= max(shortest, times * period):
                # A multiple of a smaller period covers the same stretch and comes later.
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def expected(text, shortest=6, times=4):
    own = words(text)
    found = runs(own, shortest, times)
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return len(own), found, " ".join(w for i, w in enumerate(own) if i not in gone)


def repetitive(seed):
    """Texts of two or three words, with groups repeated at random and runs inside of runs."""
    rng = random.Random(seed)
    rows = documents(seed, 30)
    for i in range(150):
        own = []
        while len(own) < rng.choice([5, 40, 120]):
            group = rng.choices("ab" if i % 2 else "abc", k=rng.choice([1, 1, 2, 3, 5, 9]))
            own += (group * rng.choice([1, 2, 4, 5, 7]))[: rng.randint(1, 60)]
        rows.append((100 + i, rng.choice([" ", "\n", " \t"]).join(own * rng.choice([1, 1, 4])), "s"))
    return rows


@pytest.mark.parametrize("seed,shortest,times", [(1, 6, 4), (2, 6, 4), (3, 6, 4), (4, 2, 2), (5, 9, 3)])
def test_equals_brute_force(spark, seed, shortest, times):
    rows = repetitive(seed)
    found = find_runs(spark.createDataFrame(rows, SCHEMA).repartition(4), shortest=shortest, times=times)
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in found.collect()}
    assert got == {i: expected(text, shortest, times) for i, text, _ in rows}


def test_odd_rows(spark):
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b " * 4, "x"), (4, None, "x"), (4, "", "x"), (5, "z " * 30_000, "x"), (5, "z " * 30_000, "x")]
    found = find_runs(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as runs", "2 as n_words"))
    assert sorted((r.doc_id or -1, [tuple(x) for x in r.runs], r.collapsed_text) for r in found.collect()) == [
        (-1, [(0, 8, 2)], "a b"), (4, [], ""), (4, [], ""), (5, [(0, 30_000, 1)], "z"), (5, [(0, 30_000, 1)], "z")]
    with pytest.raises(ValueError):
        find_runs(spark.createDataFrame(rows, SCHEMA), times=1)
