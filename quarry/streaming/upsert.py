"""Keeping a keyed table current from a stream, one new table version per micro-batch.

Each micro-batch reads the newest version written before it, merges the batch
into it by key and writes the result to a new folder ``_v=<batch id + 1>``. A
replayed batch rewrites the same folder from the same input version, so a
restart neither loses nor repeats a batch, and a reader of the table never
sees a half-written version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.sinks import partition_ids


def current_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Rows of the newest version (optionally the newest below ``before``); one folder is read."""
    versions = [v for v in partition_ids(spark, table, "_v") if before is None or v < before]
    return spark.read.parquet(f"{table}/_v={versions[-1]}")


def seed(df: DataFrame, table: str) -> None:
    """Write the starting contents as version 0."""
    df.write.mode("errorifexists").parquet(f"{table}/_v=0")


def upsert_writer(table: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A ``foreachBatch`` function applying ``merge(current, batch)`` as a new version."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = current_version(spark, table, before=batch_id + 1)
        merge(current, batch).write.mode("overwrite").parquet(f"{table}/_v={batch_id + 1}")
    return apply


def latest_login_merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge logins into a staff table: last_login becomes the greatest known, never earlier.

    Logins of ids not in the table are ignored; rows without logins are untouched.
    """
    newest = batch.groupBy("staff_id").agg(F.max("login_time").alias("_seen"))
    merged = current.join(newest, "staff_id", "left")
    return merged.withColumn("last_login", F.greatest("last_login", "_seen")).drop("_seen")
