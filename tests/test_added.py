import datetime as dt

import pytest

from quarry.plans import logins as L
from quarry.plans import staff as S
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_version_at_login(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(L.staff_version_at_login(spark, root), duck(root), L.STAFF_VERSION_AT_LOGIN_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dim_quality(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(S.dim_quality(spark, root), duck(root), S.DIM_QUALITY_SQL)


def test_dim_quality_finds_each_problem(spark, tmp_path_factory):
    # Made-up dimension rows with one problem of each kind.
    rows = [(1, "a", None, dt.date(2020, 1, 1), dt.date(2019, 1, 1), "N"),
            (2, "b", None, dt.date(2020, 1, 1), dt.date(2021, 1, 1), "N"),
            (2, "b", None, dt.date(2020, 6, 1), dt.date(9999, 12, 31), "Y"),
            (3, "c", None, dt.date(2020, 1, 1), dt.date(2020, 2, 1), "Y"),
            (3, "c", None, dt.date(2020, 2, 1), dt.date(9999, 12, 31), "Y")]
    folder = str(tmp_path_factory.mktemp("dim"))
    spark.createDataFrame(rows, "staff_id long, name string, city string, s_dt date, e_dt date, is_active string") \
        .write.parquet(f"{folder}/staff_dim.parquet")
    got = {(r["staff_id"], r["problem"]) for r in S.dim_quality(spark, folder).collect()}
    assert got == {(1, "bad_interval"), (2, "overlap"), (3, "multiple_open"), (3, "open_not_last")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_change_set(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(S.daily_change_set(spark, root), duck(root), S.DAILY_CHANGE_SET_SQL)
