import pytest

from quarry.plans import logins as L
from tests.oracle import assert_same_rows, duck

CASES = [
    (L.staff_enrich, L.STAFF_ENRICH_SQL),
    (L.unknown_staff, L.UNKNOWN_STAFF_SQL),
    (L.last_login_upsert, L.LAST_LOGIN_UPSERT_SQL),
    (L.session_windows, L.SESSION_WINDOWS_SQL),
    (L.dedup_daily, L.DEDUP_DAILY_SQL),
    (L.host_sliding_counts, L.HOST_SLIDING_COUNTS_SQL),
    (L.host_latest_start, L.HOST_LATEST_START_SQL),
    (L.host_login_join, L.HOST_LOGIN_JOIN_SQL),
    (L.host_login_interval_join, L.HOST_LOGIN_INTERVAL_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_logins_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_logins_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql)
