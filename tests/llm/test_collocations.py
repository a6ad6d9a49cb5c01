import random
import re
from collections import Counter

import pytest

from quarry.llm.collocations import collocations

SCHEMA = "text string, lang string, n int, score string"


def expected(rows, least=30, longest=4, covered=80, top=2000):
    """Every phrase counted by itself."""
    counts, total = Counter(), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            own = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(own)
            counts.update((lang, tuple(own[i : i + k])) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    good = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = []
    for lang in total:
        own = {phrase: a for (where, phrase), a in good.items() if where == lang}
        ranked = []
        for phrase, a in own.items():
            if any(len(other) > len(phrase) and 100 * b >= covered * a and inside(phrase, other) for other, b in own.items()):
                continue
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i, phrase.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "B", "É", "é", "日本", "New", "york", "City", "hall", "x", "of", "the", "ﬁ", " "]
    weights = [rng.random() ** 3 for _ in vocabulary]
    fixed = ["new york city hall", "of the", "É 日本", "a a a a a"]
    rows = []
    for _ in range(300):
        own = [rng.choice(fixed) if rng.random() < 0.3 else rng.choices(vocabulary, weights)[0] for _ in range(rng.choice([0, 1, 4, 30, 60]))]
        text = "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "? "]) for word in own)
        rows.append((text, rng.choice(["en", "en", "en", "fr", "", None, "und"]), 1, "x"))
    return [*rows, rows[0], rows[1], (None, "en", 1, "x"), ("lone", "zz", 1, "x")]


@pytest.mark.parametrize("seed,options", [(1, {}), (2, {}), (3, {"least": 3, "covered": 50}), (4, {"least": 5, "longest": 3, "top": 4})])
def test_equals_brute_force(spark, seed, options):
    rows = texts(seed)
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), **options)
    wanted = expected(rows, **options)
    assert len(wanted) > 10 and sorted(map(tuple, found.collect())) == wanted


def test_odd_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(None, None, 1, "")] * 3, SCHEMA)).count() == 0
    long = spark.createDataFrame([("ab cd " * 50_000, None, 1, "")], SCHEMA)
    assert [tuple(r) for r in collocations(long, longest=2).collect()] == [
        ("und", 1, "ab cd", 50_000, 50_000, 50_000, 100_000, 1_000_000), ("und", 2, "cd ab", 49_999, 50_000, 50_000, 100_000, 999_980)]
