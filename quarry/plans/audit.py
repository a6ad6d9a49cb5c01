"""Landing audit of the message topics, and a running word count over document text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.messages import is_json_object, payload_text
from quarry.sources.tables import read_table, stream_table
from quarry.streaming import sinks

TOPIC_TABLES = ["trade_msgs", "host_msgs", "login_msgs"]
RECORD = ["topic", "msg_partition", "msg_offset"]
# Maximal runs of white space separate words (Unicode white space).
WORD_SEPARATOR = r"(?U)\s+"


def message_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: rows, records, replays, producer retries, undecodable payloads, time span.

    Three partial aggregations, none of which holds a topic's rows together:
    per record, per (topic, payload) for retries, and per topic.
    """
    rows = reduce(lambda a, b: a.unionByName(b),
                  [read_table(spark, root, t) for t in TOPIC_TABLES])
    per_record = (rows.groupBy(*RECORD)
                  .agg(F.count("*").alias("copies"), F.first("msg_value").alias("msg_value"),
                       F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts")))
    per_payload = (per_record.filter(F.col("msg_value").isNotNull())
                   .groupBy("topic", "msg_value").agg((F.count("*") - 1).alias("extra"))
                   .groupBy("topic").agg(F.sum("extra").alias("retried")))
    undecodable = ~is_json_object(payload_text())
    per_topic = (per_record.groupBy("topic")
                 .agg(F.sum("copies").alias("rows"), F.count("*").alias("records"),
                      F.count(F.when(undecodable, 1)).alias("undecodable"),
                      F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
    return (per_topic.join(per_payload, "topic", "left")
            .select("topic", "rows", "records", (F.col("rows") - F.col("records")).alias("replayed"),
                    F.coalesce(F.col("retried"), F.lit(0)).cast("bigint").alias("retried"),
                    "undecodable", "first_ts", "last_ts"))


def words(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of the text: maximal runs of non-white-space characters, as written."""
    return (lines.select(F.explode(F.split(F.col(text_col), WORD_SEPARATOR)).alias("word"))
            .filter(F.col("word") != ""))


def doc_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count of each word over a stream of documents, kept current in update mode."""
    counts = words(stream_table(spark, root, "documents")).groupBy("word").agg(F.count("*").alias("n"))
    out = work_dir(spark, "word-count")
    sinks.to_batches(counts, f"{out}/batches", f"{out}/checkpoint", "update", "doc_word_count")
    return sinks.latest_from_batches(spark, f"{out}/batches", ["word"])


# DuckDB statements of the same results, used to check the jobs above.
MESSAGE_LANDING_AUDIT_SQL = """
WITH u AS (SELECT * FROM trade_msgs UNION ALL BY NAME SELECT * FROM host_msgs
           UNION ALL BY NAME SELECT * FROM login_msgs),
r AS (SELECT topic, msg_partition, msg_offset, any_value(msg_value) AS msg_value
      FROM u GROUP BY 1, 2, 3),
rt AS (SELECT topic, sum(n - 1) AS retried
       FROM (SELECT topic, msg_value, count(*) AS n FROM r WHERE msg_value IS NOT NULL GROUP BY 1, 2)
       GROUP BY topic),
dec AS (SELECT topic, count(*) FILTER (WHERE NOT coalesce(
               CASE WHEN json_valid(replace(decode(msg_value), chr(39), '"'))
                    THEN json_type(replace(decode(msg_value), chr(39), '"')) = 'OBJECT' END, false))
               AS undecodable, count(*) AS records
        FROM r GROUP BY topic),
t AS (SELECT topic, count(*) AS rows, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts FROM u GROUP BY topic)
SELECT t.topic, rows, records, rows - records AS replayed, CAST(coalesce(retried, 0) AS BIGINT) AS retried,
       undecodable, first_ts, last_ts
FROM t JOIN dec ON t.topic = dec.topic LEFT JOIN rt ON t.topic = rt.topic
"""

DOC_WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(regexp_split_to_array(text, '\\s+')) AS word FROM documents)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""
