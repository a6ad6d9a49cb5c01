import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.pitman_yor import Settings, _Bucket, _Entries, _Predictor, _Shape, _Sums, _Totals, score_texts
from tests.llm.texts import SCHEMA, documents, words


def tokens(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words(text)] + [None]


def test_base_scores_and_better_held_out_scores(spark):
    rows = documents(3, 600)
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("doc_id") % 5 != 1).collect()}
    learned = Counter(w for i, t, _ in rows if i % 5 != 1 for w in tokens(t))
    total, kinds = sum(learned.values()), len(learned)
    assert len(found) == len(rows)
    for i, text, _ in rows:
        own, r = tokens(text), found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learned for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((learned[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own), rel_tol=1e-9)
    held = [r for r in found.values() if r.doc_id % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_texts_share_one_probability(spark):
    learned = [(i, t, "a") for i, t in enumerate(["a b c a b", "b c a", "c a b d", "d d a"] * 5)]
    kinds = ["a", "b", "c", "d", "unseen"]
    asked = [(1000 * n + i, " ".join([w] * n), "x") for n in (1, 2) for i, w in enumerate(kinds)] + [(5000, "", "x")]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(learned + asked, SCHEMA), F.col("source") == "a").collect()}
    assert 0 < 10 ** score[5000] < 1
    assert sum(10 ** score[1000 + i] for i in range(5)) + 10 ** score[5000] < 1
    assert all(score[2000 + i] < score[1000 + i] for i in range(5))


def test_odd_tables(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(None, None, None), (1, "x", "a"), (1, "x", "a")]
    found = {r.doc_id: r.n_tokens for r in score_texts(spark.createDataFrame(rows, SCHEMA), F.lit(None).cast("boolean")).collect()}
    assert found == {None: 1, 1: 4}


def test_scores_depend_on_the_texts_alone(spark):
    # More short texts than 16 bits can number, in one batch.
    texts = spark.range(70_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a"), F.col("id") % 50, F.col("id") % 7).alias("text"))
    settings = {"spark.sql.shuffle.partitions": ["3", "11"], "spark.sql.execution.arrow.maxRecordsPerBatch": ["100000", "5000"]}
    before, found = {name: spark.conf.get(name) for name in settings}, []
    try:
        for run in range(2):
            for name, values in settings.items():
                spark.conf.set(name, values[run])
            found.append({r.doc_id: r for r in score_texts(texts.coalesce(1 + run), F.col("doc_id") % 2 == 0).collect()})
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(found[0]) == 70_000 and all(r.n_tokens == 4 for r in found[0].values())
    assert all(math.isclose(r.score, found[1][i].score, rel_tol=1e-9) for i, r in found[0].items())


def test_probabilities_after_every_context_add_up_to_one():
    shape, settings, rng = _Shape.of(1), Settings(), np.random.default_rng(4)
    code, count = np.unique(rng.geometric(0.02, 5000) % 300 * shape.contexts + rng.integers(0, 40, 5000) * 97, return_counts=True)
    word, context = np.divmod(code, shape.contexts)
    known, sizes = np.unique(word, return_counts=True)
    bucket = _Bucket(_Entries(known.astype(np.uint64), sizes, context, count), shape, settings)
    customers = np.bincount(context, count, shape.contexts)
    totals = _Totals(customers, int(count.sum()), len(known), [_Sums.split(bucket.tables(bucket.start()), shape)])
    for _ in range(settings.burn_in + settings.samples):
        *_, last = bucket.seatings(totals.past, totals.vocabulary, 1)
        totals.past.append(_Sums.split(bucket.tables(last), shape))
    predictor, asked = _Predictor(bucket, totals, 1), np.append(known, 1000).astype(np.uint64)  # 1000 stands for all unseen words
    for after in (0, 97, 970, 5):  # the last one was never met
        _, _, chance = predictor.scores(_Entries(asked, np.ones(len(asked), np.int64), np.full(len(asked), after), asked))
        assert math.isclose((10 ** chance).sum(), 1, rel_tol=1e-9)


def test_contexts_grow_with_the_texts():
    assert [_Shape.of(n).contexts for n in (0, 10**4, 10**6, 10**8)] == [1 << 12, 1 << 12, 1 << 14, 1 << 18]
