"""Stages of the corpus pipeline on small tables made up for the tests."""

import corpus_pipeline as corpus
from quarry.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def essay(topic, length=80):
    return " ".join(f"{topic}{i} is told here" for i in range(length)) + "."


def test_one_row_of_each_group_stays(spark):
    texts = [(1, essay("a")), (1, essay("a")), (1, essay("a")), (2, essay("a") + " More"), (3, essay("b")), (3, essay("c")), (4, essay("d")), (None, essay("e")), (None, None), (5, None)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in texts], SCHEMA)
    found = corpus.deduplicate(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == [(0, ""), (0, essay("e")), (1, essay("a")), (3, essay("b")), (4, essay("d")), (5, "")]
    assert corpus.deduplicate(spark, docs.limit(0), "").count() == 0


def test_all_stages_run_in_order(spark, tiny):
    result = corpus.run(spark, tiny)
    given = read_table(spark, tiny, "documents")
    assert {"shard", "slot"} < set(result.columns) and 0 < result.select("doc_id").distinct().count() < given.count()
    assert [name for name, _ in corpus.STAGES] == ["quality", "deduplicate", "decontaminate", "mix", "shard"]
