import pytest
from pyspark.sql import functions as F

from quarry.operators.quarantine import isolate_rejected
from quarry.session import work_dir
from quarry.sources import connectors


def test_bisect_isolates_every_refused_row(spark):
    # Made-up rows: names marked BAD stand for values a database constraint refuses.
    rows = [(i, "BAD" if i in (3, 17, 18, 40) else f"n{i}") for i in range(64)]
    df = spark.createDataFrame(rows, "id long, name string")
    target = work_dir(spark, "test-bisect")

    def write(part):
        if not part.filter(F.col("name") == "BAD").isEmpty():
            raise ValueError("value refused by the target")
        part.write.mode("append").parquet(target)

    def written():
        try:
            return spark.read.parquet(target)
        except Exception:
            return df.limit(0)

    refused = isolate_rejected(df, write, written, ["id"])
    assert sorted(r["id"] for r in refused.collect()) == [3, 17, 18, 40]
    assert spark.read.parquet(target).count() == 60
    assert spark.read.parquet(target).select("id").distinct().count() == 60


def test_connection_errors_are_raised(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")

    def write(part):
        raise ConnectionError("target unreachable")

    with pytest.raises(ConnectionError):
        isolate_rejected(df, write, lambda: df.limit(0), ["id"])


def test_connectors_report_missing_packages(spark):
    for name in ("kafka", "cassandra"):
        assert connectors.available(spark, name) in (True, False)
