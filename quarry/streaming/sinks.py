"""Running streaming queries into Parquet and reading their results back.

* ``to_parquet``: append-only file sink (exactly-once through its own log).
* ``to_batches``: ``foreachBatch`` sink for update and complete modes; every
  micro-batch is written to its own folder ``_batch=<id>`` (overwritten on a
  replay, so a restarted query never duplicates a batch).
* ``latest_from_batches`` / ``last_batch``: the final table of an update-mode or
  complete-mode query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.relational import latest_per_key

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Small buffers for each store: under one bound for all of them, stores wait for each other's flushes.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB on the executors' disks, in bounded memory.

    Spark's default store holds all state in memory, which the positions of all records seen would outgrow. A store
    that the session names itself is left as it is, and so are the session's settings afterwards.
    """
    if spark.conf.get(STATE_PROVIDER, None):
        yield
        return
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    try:
        for name, value in DISK_STATE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to drain its input and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Let a query that runs at an interval take in all input present, then stop it; re-raise its failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def to_parquet(stream: DataFrame, path: str, checkpoint: str, name: str | None = None,
               partition_by: Sequence[str] = (), available_now: bool = True,
               processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Append the stream to a Parquet folder."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    q = _trigger(writer, available_now, processing_time).start()
    return finish(q) if wait and (available_now and not processing_time) else q


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own, replaceable folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")
    return write


def to_batches(stream: DataFrame, path: str, checkpoint: str, output_mode: str,
               name: str | None = None, available_now: bool = True,
               processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Run an update- or complete-mode query, keeping every batch it emits."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(path)))
    if name:
        writer = writer.queryName(name)
    with state_on_disk(stream.sparkSession):
        q = _trigger(writer, available_now, processing_time).start()
    return finish(q) if wait and (available_now and not processing_time) else q


def latest_from_batches(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Final table of an update-mode query: each key's row from the last batch that emitted it."""
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "_batch"]
    return latest_per_key(rows, keys, ["_batch"]).select(*cols)


def partition_ids(spark: SparkSession, path: str, name: str) -> list[int]:
    """Integer values of the ``name=<value>`` folders directly under ``path`` (a listing, no scan)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = name + "="
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def last_batch(spark: SparkSession, path: str) -> DataFrame:
    """Final table of a complete-mode query: the rows of its last batch (only that folder is read)."""
    last = partition_ids(spark, path, "_batch")[-1]
    return spark.read.parquet(f"{path}/_batch={last}")
