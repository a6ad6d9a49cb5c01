"""Physical-plan checks: pruning, pushdown, broadcasts and no Python in native jobs."""

import contextlib
import io

import pytest
from quarry.plans import accounts, staff, trades


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_instruments_are_broadcast_and_topic_scan_is_pruned(spark, small):
    text = plan(trades.sector_rollup(spark, small))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<msg_partition:int,msg_offset:bigint,msg_value:binary>" in text


def test_filters_reach_the_scan(spark, small):
    text = plan(accounts.credit_moving_avg(spark, small))
    assert "PushedFilters: [IsNotNull(amount)" in text


@pytest.mark.parametrize("job", [
                                 staff.salary_rank, trades.symbol_stats, accounts.trailing_spend])
def test_native_jobs_run_no_python(spark, small, job):
    text = plan(job(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_top_k_is_a_per_task_top_k(spark, small):
    assert "TakeOrderedAndProject" in plan(trades.top_k(spark, small))


def test_trade_payloads_are_parsed_once(spark, small):
    parsed = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
    assert parsed(trades.trades(spark, small)) == 1


def test_sessions_are_found_from_stored_sums(spark, small):
    assert "from_json(" not in trades.symbol_sessions(spark, small)._jdf.queryExecution().optimizedPlan().toString()
