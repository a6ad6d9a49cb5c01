import pytest

from quarry.plans import staff as S
from tests.oracle import assert_same_rows, duck, rows_of_spark

CASES = [
    (S.geo_rollup, S.GEO_ROLLUP_SQL),
    (S.geo_cube, S.GEO_CUBE_SQL),
    (S.dept_pivot, S.DEPT_PIVOT_SQL),
    (S.dept_pivot_values, S.DEPT_PIVOT_VALUES_SQL),
    (S.unpivot_numbers, S.UNPIVOT_NUMBERS_SQL),
    (S.salary_rank, S.SALARY_RANK_SQL),
    (S.top_paid_per_dept, S.TOP_PAID_PER_DEPT_SQL),
    (S.change_join_report, S.CHANGE_JOIN_REPORT_SQL),
    (S.dept_city_grid, S.DEPT_CITY_GRID_SQL),
    (S.scd1_upsert, S.SCD1_UPSERT_SQL),
    (S.scd2_initialize, S.SCD2_INITIALIZE_SQL),
    (S.change_classify, S.CHANGE_CLASSIFY_SQL),
    (S.scd2_apply, S.SCD2_APPLY_SQL),
    (S.mask_columns, S.MASK_COLUMNS_SQL),
    (S.name_normalize, S.NAME_NORMALIZE_SQL),
    (S.sql_views, S.SQL_VIEWS_SQL),
    (S.set_ops, S.SET_OPS_SQL),
    (S.subtract_keep_dups, S.SUBTRACT_KEEP_DUPS_SQL),
    (S.single_file_export, S.SINGLE_FILE_EXPORT_SQL),
    (S.partitioned_catalog, S.PARTITIONED_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_staff_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_staff_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_global_view_gives_same_rows(spark, small):
    assert sorted(rows_of_spark(S.sql_views(spark, small))) == \
        sorted(rows_of_spark(S.sql_views(spark, small, use_global=True)))


def test_surrogate_ids_unique(spark, small):
    df = S.change_surrogate_ids(spark, small)
    assert df.count() == df.select("surrogate").distinct().count() == df.select("change_id").distinct().count()


def test_multi_pivot_counts(spark, small):
    wide = S.dept_country_pivot_multi(spark, small)
    cols = wide.columns[1:]
    assert cols == sorted(cols) and all("_" in c for c in cols)
    con = duck(small)
    want = con.execute("SELECT count(*) FROM staff_changes WHERE dept IS NOT NULL AND country IS NOT NULL").fetchone()[0]
    got = sum(v or 0 for r in wide.collect() for v in list(r)[1:])
    assert got == want
    assert all(v is None or v > 0 for r in wide.collect() for v in list(r)[1:])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_db_verdicts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(S.db_isolate_verdicts(spark, root), duck(root), S.DB_ISOLATE_SQL)
    assert_same_rows(S.it_staff_reload(spark, root), duck(root), S.IT_RELOAD_SQL)


def test_pending_rows_resume(spark, small):
    from quarry.operators.quarantine import pending
    v = S.db_isolate_verdicts(spark, small)
    written = v.filter("outcome = 'written'").limit(5)
    quarantined = v.filter("outcome = 'rejected'").limit(3)
    left = pending(v, written, quarantined, ["change_id"])
    assert left.count() == v.count() - written.count() - quarantined.count()
