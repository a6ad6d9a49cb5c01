import pytest
from quarry.plans import versions as V
from tests.oracle import assert_same_rows, duck

CASES = [
    (V.versioned_load, V.VERSIONED_LOAD_SQL),
    (V.versioned_as_of, V.VERSIONED_AS_OF_SQL),
    (V.versioned_restore, V.VERSIONED_RESTORE_SQL),
    (V.versioned_retention, V.VERSIONED_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_versions_match_sql(spark, small, job, sql):
    assert_same_rows(job(spark, small), duck(small), sql)


def test_history_counts(spark, small):
    con = duck(small)
    n = dict(con.execute("SELECT dept, count(*) FROM staff GROUP BY dept").fetchall())
    rows = sorted(V.versioned_history(spark, small).collect(), key=lambda r: r["version"])
    assert [r["operation"] for r in rows] == ["create", "append", "overwrite", "append"]
    written = [n["it"] + n["mgmt"], n["ops"], n["fin"], n["hr"]]
    assert [r["rows_written"] for r in rows] == written
    assert [r["rows_visible"] for r in rows] == [written[0], written[0] + written[1], written[2],
                                                 written[2] + written[3]]
    times = [r["loaded_at"] for r in rows]
    assert times == sorted(times)
