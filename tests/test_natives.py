"""Native DataFrame operations the jobs build on, checked on rows the tests make, odd rows included."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.session import shared_dir, work_dir


@pytest.fixture()
def people(spark):
    # Made-up people; the third row repeats the first, the fourth has nulls.
    return spark.createDataFrame(
        [(1, "Ann", 30, "oslo"), (2, "Bob", None, "rome"), (1, "Ann", 30, "oslo"), (4, None, None, None)],
        "id long, name string, age int, city string")


def test_rows_collections_and_partitions(spark, people):
    assert people.count() == 4 and people.distinct().count() == 3
    assert spark.range(0, 100, 1, 7).rdd.getNumPartitions() == 7
    assert people.repartition(3).rdd.getNumPartitions() == 3
    assert people.coalesce(1).rdd.getNumPartitions() == 1
    assert people.dropna(how="any").count() == 2 and people.dropna(how="all", subset=["name", "age"]).count() == 3


def test_text_json_multiline_and_parse_modes(spark):
    base = work_dir(spark, "test-natives")
    spark.createDataFrame([("a b",), ("c",)], "value string").write.text(f"{base}/text")
    assert sorted(r[0] for r in spark.read.text(f"{base}/text").collect()) == ["a b", "c"]
    doc = json.dumps([{"id": 1, "tags": ["x"]}, {"id": 2, "tags": []}])
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(f"{base}/multi")
    multi = spark.read.option("multiLine", "true").option("samplingRatio", "1.0").json(f"{base}/multi")
    assert sorted(r["id"] for r in multi.collect()) == [1, 2]
    # Deliberately broken JSON line, made up for the test.
    spark.createDataFrame([('{"id": 1}',), ('{"id": "x"',)], "value string").write.text(f"{base}/bad")
    permissive = spark.read.schema("id long").option("mode", "PERMISSIVE").json(f"{base}/bad")
    assert sorted(r["id"] for r in permissive.collect() if r["id"] is not None) == [1]
    with pytest.raises(Exception):
        spark.read.schema("id long").option("mode", "FAILFAST").json(f"{base}/bad").collect()


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "k long")
    b = spark.createDataFrame([(1,), (4,)], "k long")
    assert sorted(r[0] for r in a.union(b).collect()) == [1, 1, 1, 2, 3, 4]
    assert sorted(r[0] for r in a.union(b).distinct().collect()) == [1, 2, 3, 4]
    assert [r[0] for r in a.intersect(b).collect()] == [1]
    assert sorted(r[0] for r in a.subtract(b).collect()) == [2, 3]
    assert sorted(r[0] for r in a.exceptAll(b).collect()) == [1, 2, 3]


def test_join_kinds_and_hints(spark, people):
    cities = spark.createDataFrame([("oslo", "NO"), ("rome", "IT"), ("lima", "PE")], "city string, cc string")
    assert people.join(cities, "city", "inner").count() == 3
    assert people.join(cities, "city", "left").count() == 4
    assert people.join(cities, "city", "right").count() == 4
    assert people.join(cities, "city", "full").count() == 5
    assert people.join(cities, "city", "left_semi").count() == 3
    assert people.join(cities, "city", "left_anti").count() == 1
    assert people.crossJoin(cities).count() == 12
    plan = people.join(cities.hint("shuffle_hash"), "city")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    assert people.join(F.broadcast(cities), "city").count() == 3


def test_aggregates_first_last_and_describe(spark, people):
    row = people.agg(F.first("name", ignorenulls=True).alias("f"), F.last("name", ignorenulls=True).alias("l"),
                     F.approx_count_distinct("id", 0.05).alias("a"), F.count("age").alias("c"),
                     F.collect_set("city").alias("s")).first()
    assert row["f"] in ("Ann", "Bob") and row["l"] in ("Ann", "Bob")
    assert row["a"] == 3 and row["c"] == 2 and sorted(row["s"]) == ["oslo", "rome"]
    described = {r["summary"]: r for r in people.describe("age").collect()}
    assert described["count"]["age"] == "2" and float(described["mean"]["age"]) == 30.0


def test_scalar_functions(spark, people):
    r = people.filter("id = 2").select(
        F.translate("name", "ob", "0B").alias("t"), F.concat("name", F.lit("-"), "city").alias("c"),
        F.concat_ws("-", "name", "age").alias("cw"), F.coalesce("age", F.lit(-1)).alias("d"),
        F.get(F.split("city", "o"), 5).alias("past_end"), F.length("city").alias("n"),
        F.current_date().alias("today"), F.rand(7).alias("r"),
        F.from_csv(F.lit("1,x"), "a int, b string").alias("csv")).first()
    assert (r["t"], r["c"], r["cw"], r["d"], r["past_end"], r["n"]) == ("B0B", "Bob-rome", "Bob", -1, None, 4)
    assert 0 <= r["r"] < 1 and r["csv"]["b"] == "x" and r["today"] is not None


def test_functional_equivalents(spark):
    nums = spark.range(1, 101, 1, 4)
    assert nums.agg(F.sum("id")).first()[0] == 5050
    doubled = nums.select((F.col("id") * 2).alias("v"))
    assert doubled.agg(F.max("v")).first()[0] == 200
    words = spark.createDataFrame([("a b a",), ("b",)], "line string")
    flat = words.select(F.explode(F.split("line", " ")).alias("w"))
    assert {r["w"]: r["count"] for r in flat.groupBy("w").count().collect()} == {"a": 2, "b": 2}

    def per_batch(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": [b.num_rows]})

    sizes = nums.mapInArrow(per_batch, "n long").agg(F.sum("n")).first()[0]
    assert sizes == 100
    tagged = nums.withColumn("part", F.spark_partition_id())
    assert tagged.select("part").distinct().count() == 4

    def halve(frames):
        for pdf in frames:
            yield pdf.assign(h=pdf["id"] // 2)

    assert nums.mapInPandas(halve, "id long, h long").filter("h = 49").count() == 2
    pairs = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5)], "k string, v long")
    grouped = {r["k"]: sorted(r["vs"]) for r in pairs.groupBy("k").agg(F.collect_list("v").alias("vs")).collect()}
    assert grouped == {"x": [1, 2], "y": [5]}
    assert {r["k"]: r["count"] for r in pairs.groupBy("k").count().collect()} == {"x": 2, "y": 1}
    assert [r["v"] for r in pairs.filter(F.col("k") == "y").select("v").collect()] == [5]


def test_window_frames(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (1, 35), (2, 5)], "g int, v int")
    w = Window.partitionBy("g").orderBy("v")
    got = df.select("v", F.lag("v", 2, -1).over(w).alias("l2"),
                    F.sum("v").over(w.rangeBetween(-10, 20)).alias("near"),
                    (F.max("v").over(Window.partitionBy("g")) - F.col("v")).alias("gap")).collect()
    by_v = {r["v"]: r for r in got}
    assert by_v[35]["l2"] == 10 and by_v[10]["l2"] == -1 and by_v[10]["near"] == 30 and by_v[20]["gap"] == 15


def test_checkpoint_cuts_lineage_in_shared_folder(spark):
    assert shared_dir(spark)
    spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    df = spark.range(10).withColumn("x", F.col("id") * 3).checkpoint()
    assert df.count() == 10 and "LogicalRDD" in df._jdf.queryExecution().logical().toString()
    cached = spark.range(5).cache()
    assert cached.count() == 5 and cached.is_cached
    cached.unpersist()


def test_sql_forms(spark, people):
    people.createOrReplaceTempView("people_v")
    people.createOrReplaceGlobalTempView("people_g")
    mixed = spark.sql("SELECT name, age FROM people_v WHERE age IS NOT NULL").where("age > 20").orderBy("name")
    assert [r["name"] for r in mixed.collect()] == ["Ann", "Ann"]
    derived = spark.sql("SELECT c, n FROM (SELECT city AS c, count(*) AS n FROM global_temp.people_g GROUP BY city) t "
                        "WHERE c IN (SELECT city FROM people_v WHERE name = 'Bob')")
    assert [tuple(r) for r in derived.collect()] == [("rome", 1)]
    spark.udf.register("plus_one", lambda x: None if x is None else x + 1, "long")
    assert spark.sql("SELECT plus_one(id) AS p FROM people_v WHERE id = 4").first()["p"] == 5
    assert any(t.name == "people_v" for t in spark.catalog.listTables())


def test_arrow_python_udf(spark, people):
    shout = F.udf(lambda s: None if s is None else s.upper() + "!", "string", useArrow=True)
    got = sorted((r["id"], r["s"]) for r in people.select("id", shout("name").alias("s")).distinct().collect())
    assert got == [(1, "ANN!"), (2, "BOB!"), (4, None)]
