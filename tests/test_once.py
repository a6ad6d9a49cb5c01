import pytest

from quarry.plans import trades
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [(trades.running_total, trades.RUNNING_TOTAL_SQL), (trades.dedup_count, trades.DEDUP_COUNT_SQL)])
def test_totals_on_odd_rows(spark, data_root, job, sql):
    assert_same_rows(job(spark, f"{data_root}/odd"), duck(f"{data_root}/odd"), sql)
