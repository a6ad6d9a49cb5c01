"""The operators applied to the standard tables, one function of (spark, root) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.anchored_dedup import remove_repeats
from quarry.llm.collocations import collocations
from quarry.llm.histogram_shards import ROW_BYTES, shard_by_bytes
from quarry.llm.line_quality import judge_quality
from quarry.llm.pivotal_mix import choose_copies
from quarry.llm.periodic_runs import find_runs
from quarry.llm.pitman_yor import score_texts
from quarry.llm.secret_scan import KINDS, scan_secrets
from quarry.llm.shingle_join import near_duplicates
from quarry.llm.template_match import find_contamination
from quarry.llm.toxicity import learn_lexicon, score_toxicity
from quarry.llm.url_rules import judge_urls
from quarry.sources.tables import read_table


def word_count() -> Column:
    """Words in the ``text`` column."""
    return F.regexp_count("text", F.lit(r"[^ \t-\r]+"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether line-first cleaning keeps it."""
    return judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", F.col("counts.words").alias("n_words"), "counts.word_chars", F.col("counts.symbols").alias("n_symbols"),
        F.col("counts.dup_lines").alias("n_dup_lines"), F.col("counts.repeat_words").alias("n_repeat_words"),
        "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its number of shingles and the first document of its near-duplicate group."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and place in it, with its stored size and its text's CRC-32."""
    text = F.coalesce("text", F.lit(""))
    return shard_by_bytes(read_table(spark, root, "documents")).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside passages that an earlier document holds, and a digest of the rest."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return choose_copies(read_table(spark, root, "documents"), word_count()).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_runs(documents: DataFrame) -> DataFrame:
    """Number of runs of each document, the one that repeats most often, and digests of all runs and of what is left."""
    # Lengths over periods are compared by cross products, so equal ratios are ties.
    better = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    most = F.get(F.array_sort("runs", lambda a, b: F.coalesce(
        *[F.nullif(F.signum(x).cast("int"), F.lit(0)) for x in (better(a, b), a["start"] - b["start"], a["period"] - b["period"])],
        F.lit(0))), F.lit(0))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return find_runs(documents).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind stand in each document, a digest of their places, and the places of all secrets."""
    plain = F.filter("findings", lambda found: found["layers"] == "")
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda found: found["kind"] == kind)).cast("long")
    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS], F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"))


def _bucket(modulus: int) -> Column:
    """Fold of a document by the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document by a hierarchical Pitman-Yor model of four fifths of them."""
    scored = score_texts(read_table(spark, root, "documents"), _bucket(5) != 1)
    return scored.select("doc_id", (_bucket(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_toxicity(spark: SparkSession, root: str, most_labels: int = 50_000) -> DataFrame:
    """Toxicity of each document by a lexicon learned from two thirds of the labels.

    The lexicon is learned from about ``most_labels`` of them, chosen by a hash of the id; all documents are scored.
    """
    documents = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_bucket(3) != 1).select("doc_id", "toxic")
    share = min(1.0, most_labels / max(labels.count(), 1))
    # So few ids go to every task, and only the texts that they name move.
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    lexicon = learn_lexicon(documents.join(chosen, "doc_id").select("text", "toxic"))
    return score_toxicity(documents, lexicon).select(
        "doc_id", (_bucket(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "matches")


# Fixed decisions about hosts and their paths; the longest that fits a url holds.
HOST_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Whether each page's url is allowed, by fixed rules and by what labelled urls teach about the others."""
    return judge_urls(pages, HOST_RULES, labelled)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names and units."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
