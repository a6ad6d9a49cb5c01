import datetime as dt
import json

from pyspark.sql import functions as F

from quarry.plans import trades as TR
from quarry.session import work_dir
from quarry.streaming import sinks
from quarry.streaming.windows import ProgressLog, progress_table
from tests.oracle import duck

# A far-future trade, made up for the test, that pushes the watermark past every real window.
SENTINEL = "{ 'id': 'ZZZZ', 'type': 'buy', 'amount': 1, 'time': '01-01-2100-00-00' }"

WINDOW_SQL = f"""WITH {TR.VALID_TRADES_CTE},
b AS (SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300) AS ws FROM t)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, CAST(sum(profit) AS BIGINT) AS profit,
       count(*) AS trades
FROM b GROUP BY ws
"""


def _aggs():
    return [F.sum("profit").cast("bigint").alias("profit"), F.count("*").alias("trades")]


def test_processing_time_trigger_drains_and_stops(spark, small):
    from quarry.sources.tables import stream_table
    base = work_dir(spark, "test-interval")
    stream = stream_table(spark, small, "trade_msgs").select("msg_partition", "msg_offset")
    q = sinks.to_parquet(stream, f"{base}/out", f"{base}/ckpt", "test_interval", processing_time="1 second")
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    rows = duck(small).execute("SELECT count(*) FROM trade_msgs").fetchone()[0]
    assert spark.read.parquet(f"{base}/out").count() == rows


def test_stream_table_reads_folder_tables(spark, small):
    from quarry.sources.tables import stream_table
    base = work_dir(spark, "test-folder-table")
    spark.read.parquet(f"{small}/trade_msgs.parquet").repartition(4).write.parquet(f"{base}/trade_msgs.parquet")
    out = work_dir(spark, "test-folder-out")
    sinks.to_parquet(stream_table(spark, base, "trade_msgs", max_files_per_trigger=2), f"{out}/d", f"{out}/c", "folder_t")
    assert spark.read.parquet(f"{out}/d").count() == spark.read.parquet(f"{small}/trade_msgs.parquet").count()


def assert_state_on_disk(spark, query):
    operators = query.lastProgress["stateOperators"]
    assert operators and all("rocksdbPutCount" in op["customMetrics"] for op in operators)
    assert spark.conf.get(sinks.STATE_PROVIDER, None) is None
