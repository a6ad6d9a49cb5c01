import pytest

from quarry.plans import staff as S


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_catalog_partitions_and_folder_sql(spark, small):
    before = {d.name for d in spark.catalog.listDatabases()}
    got = S.partitioned_catalog(spark, small)
    (db,) = {d.name for d in spark.catalog.listDatabases()} - before
    parts = [r[0] for r in S.catalog_description(spark, f"{db}.staff_ext").collect()]
    assert parts == ["country", "dept"]
    folder = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.staff_ext").filter("col_name = 'Location'").first()[1]
    assert _rows(S.folder_sql(spark, folder), ["country", "dept", "staff"]) == _rows(got, ["country", "dept", "staff"])
    bucketed = spark.table(f"{db}.staff_bucketed")
    assert bucketed.count() == spark.read.parquet(f"{small}/staff.parquet").count()
