import json
import math

import pytest

from quarry.plans import trades as TR
from tests.oracle import assert_same_rows, duck

CASES = [
    (TR.salted_instrument_join, TR.SALTED_JOIN_SQL),
    (TR.symbol_stats, TR.SYMBOL_STATS_SQL),
    (TR.sector_rollup, TR.SECTOR_ROLLUP_SQL),
    (TR.side_cube, TR.SIDE_CUBE_SQL),
    (TR.top_k, TR.TOP_K_SQL),
    (TR.profit_window_update, TR.PROFIT_WINDOW_UPDATE_SQL),
    (TR.profit_window_append, TR.PROFIT_WINDOW_APPEND_SQL),
    (TR.max_sliding, TR.MAX_SLIDING_SQL),
    (TR.instrument_enrich, TR.INSTRUMENT_ENRICH_SQL),
    (TR.unlisted_outer, TR.UNLISTED_OUTER_SQL),
    (TR.profit_window_complete, TR.PROFIT_WINDOW_COMPLETE_SQL),
    (TR.dedup_count, TR.DEDUP_COUNT_SQL),
    (TR.running_total, TR.RUNNING_TOTAL_SQL),
    (TR.sql_large_buys, TR.SQL_LARGE_BUYS_SQL),
    (TR.window_analytics, TR.WINDOW_ANALYTICS_SQL),
    (TR.multi_sink, TR.MULTI_SINK_SQL),
    (TR.large_alerts, TR.LARGE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trades_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_trades_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql)


def _valid_count(con):
    return con.execute(f"WITH {TR.VALID_TRADES_CTE} SELECT count(*) FROM t").fetchone()[0]


def test_describe_matches_moments(spark, small):
    got = {r["summary"]: r for r in TR.amount_describe(spark, small).collect()}
    con = duck(small)
    n, mean, sd, lo, hi = con.execute(
        f"WITH {TR.VALID_TRADES_CTE} SELECT count(*), avg(amount), stddev_samp(amount), min(amount), "
        "max(amount) FROM t").fetchone()
    assert int(got["count"]["amount"]) == n
    assert math.isclose(float(got["mean"]["amount"]), mean, rel_tol=1e-9)
    assert math.isclose(float(got["stddev"]["amount"]), sd, rel_tol=1e-9)
    assert int(got["min"]["amount"]) == lo and int(got["max"]["amount"]) == hi
    assert int(got["min"]["profit"]) == -hi or int(got["min"]["profit"]) < 0


def test_approx_distinct_within_bounds(spark, small):
    con = duck(small)
    exact = dict(con.execute(
        f"WITH {TR.VALID_TRADES_CTE} SELECT symbol, count(DISTINCT event_time) FROM t GROUP BY 1").fetchall())
    counts = dict(con.execute(f"WITH {TR.VALID_TRADES_CTE} SELECT symbol, count(*) FROM t GROUP BY 1").fetchall())
    rows = TR.approx_distinct(spark, small).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[r["symbol"]]
        assert r["trades"] == counts[r["symbol"]]
        if e < 10:
            assert r["approx_minutes"] == e
        else:
            assert abs(r["approx_minutes"] - e) <= 0.2 * e


def test_sampling_properties(spark, small):
    n = _valid_count(duck(small))
    sample = TR.sample_fraction(spark, small)
    k = sample.count()
    assert sample.select("msg_partition", "msg_offset").distinct().count() == k
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(k - 0.01 * n) <= 5 * sd
    split = TR.random_split(spark, small)
    assert split.count() == split.select("msg_partition", "msg_offset").distinct().count() == n
    ones = split.filter("split = 1").count()
    assert abs(ones - 0.2 * n) <= 5 * math.sqrt(n * 0.2 * 0.8)
    drawn = TR.sample_n(spark, small)
    assert drawn.count() == drawn.select("msg_partition", "msg_offset").distinct().count() == min(1000, n)


def test_strict_read_fails_on_malformed_payloads(spark, small):
    with pytest.raises(Exception, match="(?i)malformed"):
        TR.json_strict_read(spark, small).collect()


def test_reencoded_messages_parse_back(spark, small):
    con = duck(small)
    want = {(r[0], r[1]): r for r in con.execute(
        f"WITH {TR.VALID_TRADES_CTE} SELECT msg_partition, msg_offset, symbol, side, amount, profit, "
        "strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') FROM t").fetchall()}
    rows = TR.message_reencode(spark, small).collect()
    assert len(rows) == len(want)
    for r in rows:
        v = json.loads(bytes(r["value"]).decode())
        w = want[(r["src_partition"], r["src_offset"])]
        assert bytes(r["key"]).decode() == w[2]
        assert (v["symbol"], v["side"], v["amount"], v["profit"], v["event_time"]) == w[2:]


def test_multi_sink_queries_restart_alone(spark, small):
    from quarry.session import work_dir
    from quarry.sources.tables import stream_table
    from quarry.streaming import sinks
    out = work_dir(spark, "test-multi")
    TR.start_archive_and_counts(spark, stream_table(spark, small, "trade_msgs"), out)
    TR.start_archive_and_counts(spark, stream_table(spark, small, "trade_msgs"), out, which=("minutes",))
    TR.start_archive_and_counts(spark, stream_table(spark, small, "trade_msgs"), out, which=("archive",))
    assert_same_rows(sinks.latest_from_batches(spark, f"{out}/minutes", ["minute_start"]), duck(small),
                     TR.MULTI_SINK_SQL)
    records = duck(small).execute("SELECT count(DISTINCT (msg_partition, msg_offset)) FROM trade_msgs").fetchone()[0]
    archive = spark.read.parquet(f"{out}/archive")
    assert archive.count() == records


def test_strict_read_returns_rows_on_clean_payloads(spark, small, tmp_path_factory):
    con = duck(small)
    clean = con.execute(
        f"WITH {TR.VALID_TRADES_CTE} SELECT msg_partition, msg_offset FROM t").fetchall()
    folder = str(tmp_path_factory.mktemp("clean"))
    keys = spark.createDataFrame(clean, "msg_partition int, msg_offset long")
    msgs = spark.read.parquet(f"{small}/trade_msgs.parquet").join(keys, ["msg_partition", "msg_offset"])
    msgs.write.parquet(f"{folder}/trade_msgs.parquet")
    rows = TR.json_strict_read(spark, folder).collect()
    assert len(rows) == len(clean) and all(r["id"] is not None for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_symbol_sessions(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(TR.symbol_sessions(spark, root), duck(root), TR.SYMBOL_SESSIONS_SQL)
