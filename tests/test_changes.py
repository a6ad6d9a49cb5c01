import pytest
from quarry.operators.quarantine import resume_load
from quarry.plans import staff, versions
from quarry.sources.tables import read_table
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (versions.version_diff, versions.VERSION_DIFF_SQL), (staff.complete_publish, staff.COMPLETE_PUBLISH_SQL),
    ])
def test_equals_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("first", ["reading_id % 3 = 1", "temp is null", "false", "true"])
def test_a_resumed_load_finishes_whatever_was_done(spark, tiny, tmp_path, first):
    rows = read_table(spark, tiny, "appliance_readings")
    load = lambda part: resume_load(spark, part, f"{tmp_path}/target", f"{tmp_path}/refused", ["reading_id"], rows["temp"].isNotNull())
    load(rows.where(first))
    done = load(rows).select("reading_id", "temp", "outcome").collect()
    assert len(done) == rows.distinct().count() and all((r.temp is None) == (r.outcome == "quarantined") for r in done)
    assert load(rows).count() == len(done) and load(rows).where("run > 2").count() == 0
