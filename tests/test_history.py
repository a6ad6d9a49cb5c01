import itertools

import pytest
from pyspark.sql import functions as F

from quarry.plans import accounts, trades
from quarry.sources.tables import read_table
from quarry.streaming import history, sinks, windows
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holder_history(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(accounts.holder_history(spark, root), duck(root), accounts.HOLDER_HISTORY_SQL)


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1::2])
def test_order_of_arrival_and_restarts_change_nothing(spark, tiny, tmp_path, order):
    ops = read_table(spark, tiny, "counter_ops")
    stream = lambda: spark.readStream.schema(ops.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    for part in order:
        ops.where(F.pmod(F.xxhash64("op_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        history.keep(stream(), f"{tmp_path}/table", f"{tmp_path}/checkpoint", "1 second")  # a restart each time
    history.keep(stream(), f"{tmp_path}/table", f"{tmp_path}/checkpoint", "1 second")
    assert_same_rows(history.current(spark, f"{tmp_path}/table"), duck(tiny), accounts.HOLDER_HISTORY_SQL)


def test_every_progress_report_is_stored(spark, tmp_path):
    spark.range(0, 360, numPartitions=120).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    log = windows.ProgressLog(spark, f"{tmp_path}/progress", "long_stream")
    spark.streams.addListener(log)
    counted = stream.observe("seen", F.count(F.lit(1)).alias("rows"))
    sinks.finish(counted.writeStream.format("noop").queryName("long_stream").option("checkpointLocation", f"{tmp_path}/c").trigger(availableNow=True).start())
    log.wait()
    found = windows.progress_table(spark, f"{tmp_path}/progress").where("input_rows > 0")
    files = spark.read.parquet(f"{tmp_path}/in").select(F.input_file_name()).distinct().count()
    assert found.count() == files > 100 and found.agg(F.sum("input_rows")).first()[0] == 360
    assert found.first().observed == '{"seen":{"rows":"3"}}'
