import pytest

from quarry.plans import logins, staff, trades
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (trades.watermark_delays, trades.WATERMARK_DELAYS_SQL),
    (logins.service_usage, logins.SERVICE_USAGE_SQL), (staff.payroll_history, staff.PAYROLL_HISTORY_SQL),
    ])
def test_equals_its_statement(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root), sql)
