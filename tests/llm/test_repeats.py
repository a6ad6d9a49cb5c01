import pytest

from quarry.llm.anchored_dedup import COVER, PERIOD, remove_repeats
from tests.llm.texts import SCHEMA, documents, words


def cut(rows, window=13):
    first = {}
    for i, text, _ in rows:
        own = words(text)
        for at in range(len(own) - window + 1):
            key = tuple(own[at:at + window])
            first[key] = min(first.get(key, i), i)
    out = set()
    for i, text, _ in rows:
        own = words(text)
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at:at + window])] < i for k in range(window)}
        out.add((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    rows = documents(seed)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert {tuple(r) for r in found.collect()} == cut(rows)


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_odd_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text, "x"), (4, text, "x"), (4, text, "x"), (8, text + " end", "x")]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.doc_id or -1, r.n_words, r.n_removed, r.kept_text) for r in found.collect()) == [
        (-1, 20, 0, text), (4, 20, 0, text), (4, 20, 0, text), (8, 21, 20, "end")]
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame(rows, SCHEMA), window=7)
