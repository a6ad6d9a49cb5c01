import pytest

from quarry.plans import accounts as A
from tests.oracle import assert_same_rows, duck

CASES = [
    (A.op_category, A.OP_CATEGORY_SQL),
    (A.trailing_spend, A.TRAILING_SPEND_SQL),
    (A.credit_moving_avg, A.CREDIT_MOVING_AVG_SQL),
    (A.op_pivot, A.OP_PIVOT_SQL),
    (A.key_folds, A.KEY_FOLDS_SQL),
    (A.last_op, A.LAST_OP_SQL),
    (A.lookup_busiest, A.LOOKUP_BUSIEST_SQL),
    (A.timestamp_normalize, A.TIMESTAMP_NORMALIZE_SQL),
    (A.day_parse_format, A.DAY_PARSE_FORMAT_SQL),
    (A.late_arrivals, A.LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_accounts_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_accounts_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_results_do_not_depend_on_the_callers_time_zone(spark, small):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(A.late_arrivals(spark, small), duck(small), A.LATE_ARRIVALS_SQL)
        assert_same_rows(A.timestamp_normalize(spark, small), duck(small), A.TIMESTAMP_NORMALIZE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
