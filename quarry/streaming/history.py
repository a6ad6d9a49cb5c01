"""A type-2 history of account holders that late operations can reopen.

Every micro-batch stores the last holder per account and day that it saw. The versions of the accounts that it
touched are then built anew from all their stored days, so the order of arrival doesn't matter, and the other accounts
are left alone. Both parts are written per batch id: a batch that is repeated after a restart replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import utc_date
from quarry.streaming import sinks

OPEN_END = dt.date(9999, 12, 31)


def last_of_day(operations: DataFrame) -> DataFrame:
    """The holder that an account's last operation of each UTC day names; unnamed holders don't count."""
    order = F.struct("op_ts", "op_id")
    return (operations.withColumn("holder", F.lower(F.trim("holder"))).where("holder <> ''")
            .groupBy("accno", utc_date("op_ts").alias("day")).agg(F.max_by("holder", order).alias("holder"), F.max(order).alias("last")))


def versions(days: DataFrame) -> DataFrame:
    """Type-2 rows of accounts from their holder on each day; an account has one row per day at most."""
    account = Window.partitionBy("accno").orderBy("day")
    begins = days.withColumn("before", F.lag("holder").over(account)).where(~F.col("holder").eqNullSafe(F.col("before")))
    after = F.lead("day").over(account)
    return begins.select("accno", "holder", F.col("day").alias("s_dt"), F.coalesce(after, F.lit(OPEN_END)).alias("e_dt"),
                         F.when(after.isNull(), "Y").otherwise("N").alias("is_active"))


def _writer(table: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last_of_day(batch).write.mode("overwrite").parquet(f"{table}/days/_batch={batch_id}")
        days = spark.read.parquet(f"{table}/days")
        touched = days.where(F.col("_batch") == batch_id).select("accno").distinct()
        known = (days.where(F.col("_batch") <= batch_id).join(touched, "accno", "left_semi")
                 .groupBy("accno", "day").agg(F.max_by("holder", "last").alias("holder")))
        versions(known).write.mode("overwrite").parquet(f"{table}/versions/_batch={batch_id}")
    return apply


def keep(operations: DataFrame, table: str, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
    """Bring the history at ``table`` up to date from a stream, with a batch every ``interval``; returns when all input is in.

    ``table`` and ``checkpoint`` belong together: with both kept, a later call goes on where this one stopped.
    """
    return sinks.drain(operations.writeStream.foreachBatch(_writer(table)).option("checkpointLocation", checkpoint)
                       .trigger(processingTime=interval).start())


def current(spark: SparkSession, table: str) -> DataFrame:
    """The history as it stands: each account's versions from the last batch that touched it."""
    rows = spark.read.parquet(f"{table}/versions")
    newest = F.max("_batch").over(Window.partitionBy("accno"))
    return rows.withColumn("_newest", newest).where("_batch = _newest").drop("_batch", "_newest")
