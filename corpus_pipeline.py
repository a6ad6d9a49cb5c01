"""From raw documents to shards for training: clean, de-duplicate, decontaminate, mix, shard.

Each stage takes the session, the documents that the stage before kept, and the folder of the tables.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.histogram_shards import shard_by_bytes
from quarry.llm.line_quality import judge_quality
from quarry.llm.pivotal_mix import mix
from quarry.llm.queries import word_count
from quarry.llm.shingle_join import near_duplicates
from quarry.llm.staging import settle
from quarry.llm.template_match import find_contamination
from quarry.session import work_dir
from quarry.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    cleaned = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judge_quality(docs).where("kept").select(*[cleaned.get(c, F.col(c)).alias(c) for c in docs.columns])


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates.

    Rows that repeat an id are one document, of which the row with the first text in byte order stays. Rows with a null id all stay.
    """
    groups = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("first"))
    decided = settle(groups.where("rows > 1 or doc_id <> first"))
    kept = docs.join(decided.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = decided.where("doc_id = first").select("doc_id")
    if repeated.isEmpty():  # a join would move all texts to find nothing
        return kept
    again = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*"))
    return kept.unionByName(again)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mix(docs, word_count())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and place in it."""
    return shard_by_bytes(docs)


STAGES = [
    ("quality", quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result in the shared folder for the next."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
