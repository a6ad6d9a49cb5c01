"""Streams of landed message topics: decode, de-duplicate and total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.messages import RECORD_KEY, decode_hosts, decode_logins, decode_trades

# How far event or arrival times may run apart where a job bounds its state by them.
REDELIVERY_WINDOW = "1 hour"


def distinct_stream_records(rows: DataFrame, time_col: str = "msg_ts",
                            delay: str = REDELIVERY_WINDOW) -> DataFrame:
    """Drop re-delivered copies of a record with state bounded by a watermark on ``time_col``.

    Copies are identical rows, so any of their time columns (arrival or a decoded
    event time) can carry the watermark; a job declares the one it needs once.
    """
    return rows.withWatermark(time_col, delay).dropDuplicates([*RECORD_KEY, time_col])


def _decoded(msgs: DataFrame, decode, time_col: str, delay: str, keep_invalid: bool = False) -> DataFrame:
    """De-duplicate records and decode them, parsing after the shuffle when possible.

    By default the raw records are de-duplicated first, so parsing runs spread over
    the shuffle's partitions. This keeps every record's position as state and has no
    time limit, so records that land late still count; the arrival watermark declared
    after it is for the operators that follow. An event-time watermark needs the
    parsed time, so parsing comes first there.
    """
    if time_col == "msg_ts":
        once = msgs.select(*RECORD_KEY, "msg_value", "msg_ts").dropDuplicates(RECORD_KEY)
        rows = decode(once.withWatermark(time_col, delay))
        return rows if keep_invalid else rows.filter("valid").drop("valid", "raw")
    rows = decode(msgs)
    if not keep_invalid:
        rows = rows.filter("valid").drop("valid", "raw")
    return distinct_stream_records(rows, time_col, delay)


def stream_trades(msgs: DataFrame, keep_invalid: bool = False, time_col: str = "msg_ts",
                  delay: str = REDELIVERY_WINDOW) -> DataFrame:
    """Decoded trades of a message stream, one row per record; invalid ones dropped."""
    return _decoded(msgs, decode_trades, time_col, delay, keep_invalid)


def stream_logins(msgs: DataFrame, time_col: str = "msg_ts", delay: str = REDELIVERY_WINDOW) -> DataFrame:
    """Decoded valid logins of a message stream, one row per record."""
    return _decoded(msgs, decode_logins, time_col, delay)


def stream_hosts(msgs: DataFrame, time_col: str = "msg_ts", delay: str = REDELIVERY_WINDOW) -> DataFrame:
    """Decoded valid host starts of a message stream, one row per record."""
    return _decoded(msgs, decode_hosts, time_col, delay)


def signed_totals(trades: DataFrame, *keys) -> DataFrame:
    """Net position, bought and sold amounts, trade count and last event per key."""
    return trades.groupBy(*keys).agg(
        F.sum("profit").cast("bigint").alias("net"),
        F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("amount"))), F.lit(0)).cast("bigint")
        .alias("bought"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("amount"))), F.lit(0)).cast("bigint")
        .alias("sold"),
        F.count("*").alias("trades"),
        F.max("event_time").alias("last_event"))
