"""Records that land out of order still count, and refused or odd text is kept whole."""

import pytest
from pyspark.sql import functions as F
from quarry.operators.quarantine import isolate_rejected
from quarry.operators.reshape import count_grid
from quarry.plans.trades import strict_trades
from quarry.sources.messages import is_json_object
from quarry.sources.tables import read_table
from quarry.streaming.topics import signed_totals, stream_trades


def test_totals_do_not_depend_on_landing_order(spark, tiny, tmp_path):
    msgs = read_table(spark, tiny, "trade_msgs")
    cuts = msgs.select(F.percentile(F.unix_micros("msg_ts"), F.array(F.lit(0.33), F.lit(0.66)))).first()[0]
    at = F.unix_micros("msg_ts")
    for part in (at > cuts[1], (at > cuts[0]) & (at <= cuts[1]), at <= cuts[0]):  # newest first
        msgs.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    query = (signed_totals(stream_trades(stream), "symbol").writeStream.format("memory").queryName("late_totals")
             .outputMode("complete").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3
    whole = signed_totals(stream_trades(msgs), "symbol")
    assert sorted(map(str, spark.table("late_totals").collect())) == sorted(map(str, whole.collect()))


def test_every_refused_row_is_isolated_with_its_whole_error(spark):
    held = []

    def write(part):
        rows = part.collect()
        if any(r.id % 2 for r in rows):
            raise ValueError("refused\n" + "x" * 400)
        held.extend(r.id for r in rows)

    refused = isolate_rejected(spark.range(6).coalesce(1), write, lambda: spark.createDataFrame(
        [(i,) for i in held], "id long"), ["id"]).collect()
    assert sorted(r.id for r in refused) == list(range(1, 6, 2)) and sorted(held) == list(range(0, 6, 2))
    assert all(r.error.endswith("x" * 400) for r in refused)


def test_equal_refused_rows_are_isolated_together(spark):
    def write(part):
        if not part.isEmpty():
            raise ValueError("refused")

    rows = spark.createDataFrame([(1, "a")] * 3 + [(2, "b")] * 2, "id long, name string")
    refused = isolate_rejected(rows, write, lambda: rows.limit(0), ["id"])
    assert sorted(r.id for r in refused.collect()) == [1, 1, 1, 2, 2]


@pytest.mark.parametrize("payload,fault", [
    ("{'id': 'A', 'type': 'buy', 'amount': 1, 'time': 't'}] junk", "not one JSON object"),
    ("{'id': 7, 'type': 'buy', 'amount': 1, 'time': 't'}", "another type"), ("{'id': 'A', 'type': 'buy', 'amount': 'x'}", "MALFORMED"),
    ("{'id': 'A', 'type': null, 'amount': 1}", None)])
def test_strict_read_of_broken_payloads(spark, payload, fault):
    # Broken payloads, made up for the test.
    records = spark.createDataFrame([(bytearray(payload, "utf8"),)], "msg_value binary")
    if fault:
        with pytest.raises(Exception, match=fault):
            strict_trades(records).collect()
    else:
        assert strict_trades(records).first().id == "A"


def test_exactly_one_json_object(spark):
    # Broken and odd payloads, made up for the test.
    texts = ['{"a": 1}', "{'a': 'b'}", '{"a": 1} junk', '{"a": 1},{"b": 2}', "", None, "[]", "word", '{"a": {"b": [1]}}', '{"a": 1}] junk', '{},"end":1}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in df.where(is_json_object(F.col("t"))).collect()} == {0, 1, 8}


def test_grid_of_names_that_differ_in_case(spark):
    df = spark.createDataFrame([("it", "Rome"), ("hr", "rome"), ("it", "Rome"), ("hr", None)], "d string, c string")
    assert {tuple(r) for r in count_grid(df, "d", "c").collect()} == {
        ("it", "Rome", 2), ("hr", "Rome", 0), ("it", "rome", 0), ("hr", "rome", 1)}
