"""Live event-time window aggregation over a decoded trade stream, with a watermark.

The watermark (greatest event time seen minus the delay) moves between
micro-batches. In append mode a window is emitted once, after the watermark
passes its end; in update mode each batch emits the windows it changed. Rows
for windows that already closed are dropped as late.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from quarry.session import write_file
from quarry.streaming.topics import stream_trades


def trade_windows(msgs: DataFrame, size: str, slide: str | None = None, delay: str = "15 minutes",
                  keys: Sequence[str] = (), aggs: Sequence[Column] = ()) -> DataFrame:
    """Aggregates per event-time window (and keys) of the valid trades in a message stream."""
    trades = stream_trades(msgs, time_col="event_time", delay=delay)
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    grouped = trades.groupBy(w.alias("w"), *keys).agg(*aggs)
    values = [c for c in grouped.columns if c not in ("w", *keys)]
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *keys, *values)


def with_metrics(stream: DataFrame, name: str) -> DataFrame:
    """Attach per-batch row count and latest event time, reported in the query's progress."""
    return stream.observe(name, F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("max_event"))


class ProgressLog(StreamingQueryListener):
    """Stores every progress report of the query called ``name`` as a file under ``folder``.

    A query itself remembers only its latest reports. Add the log with ``spark.streams.addListener`` before the query
    starts, and ``wait`` for the last report after it has ended.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.folder, self.name = spark, folder, name
        self.run, self.ended = None, threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self.run:
            report = event.progress
            write_file(self.spark, f"{self.folder}/{self.run}-{report.batchId}-{report.timestamp.replace(':', '')}.json",
                       json.dumps(json.loads(report.json)).encode())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()

    def wait(self, seconds: float = 60) -> None:
        """Reports arrive after the query has moved on; return once the last one is stored."""
        if not self.ended.wait(seconds):
            raise TimeoutError(f"no end of query {self.name} was reported")
        self.spark.streams.removeListener(self)


REPORT = ("batchId bigint, numInputRows bigint, inputRowsPerSecond double, processedRowsPerSecond double, "
          "stateOperators array<struct<numRowsTotal: bigint>>, observedMetrics map<string, string>")


def progress_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch input rows, rates, state rows and observed metrics that a ``ProgressLog`` stored."""
    state = F.aggregate(F.coalesce("stateOperators", F.array()), F.lit(0).cast("bigint"), lambda total, op: total + op["numRowsTotal"])
    parsed = lambda m: F.from_json(m, "map<string, string>")
    metrics = F.to_json(F.transform_values(F.coalesce("observedMetrics", F.create_map()), lambda _, v: parsed(v)))
    zero = lambda rate: F.coalesce(rate, F.lit(0.0))
    return (spark.read.schema(REPORT).json(folder).select(
        F.col("batchId").alias("batch_id"), F.col("numInputRows").alias("input_rows"), zero("inputRowsPerSecond").alias("input_rate"),
        zero("processedRowsPerSecond").alias("process_rate"), state.alias("state_rows"), metrics.alias("observed")))
