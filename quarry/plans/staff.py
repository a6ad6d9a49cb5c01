"""Staff roster jobs: subtotals, pivots, rankings, dimension upkeep, masking, SQL and exports.

``staff`` is the current roster (one row per ``staff_id``), ``staff_dim`` its
type-2 history and ``staff_changes`` a change set that may repeat keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import floor_to_multiple, initial_mask, utc_date
from quarry.functions.names import register_name_cleaner
from quarry.operators import dimensions, reshape
from quarry.operators.ranking import histogram_rank
from quarry.operators.relational import join_row_counts, latest_per_key, membership, subtract_keys
from quarry.session import use_utc, work_dir
from quarry.sources import export
from quarry.sources.tables import read_table

SCD2_INIT_DATE = dt.date(2024, 3, 4)
SCD2_APPLY_DATE = dt.date(2024, 4, 1)
CHANGE_ORDER = ["changed_at", "change_id"]


def _staff(spark, root):
    return read_table(spark, root, "staff")


def _latest_changes(spark, root) -> DataFrame:
    """One change per staff_id: greatest changed_at, ties by greatest change_id."""
    return latest_per_key(read_table(spark, root, "staff_changes"), ["staff_id"], CHANGE_ORDER)


def geo_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Staff count and ages by country and city, with country subtotals and a grand total."""
    return (_staff(spark, root)
            .rollup("country", "city")
            .agg(F.grouping_id().cast("int").alias("level"), F.count("*").alias("staff"),
                 F.count("age").alias("ages"), F.sum("age").alias("total_age"))
            .select("country", "city", "level", "staff", "ages", "total_age")
            .orderBy(F.asc_nulls_first("country"), F.asc_nulls_first("city"), "level"))


def geo_cube(spark: SparkSession, root: str) -> DataFrame:
    """Staff count and mean salary for every subset of country, city and dept."""
    return (_staff(spark, root)
            .cube("country", "city", "dept")
            .agg(F.grouping_id().cast("int").alias("grouping"), F.count("*").alias("staff"),
                 F.avg("salary").alias("mean_salary")))


def dept_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Total salary per country, one column per department found in the data."""
    staff = _staff(spark, root)
    return staff.groupBy("country").pivot("dept", reshape.present_values(staff, "dept")).sum("salary")


def dept_pivot_values(spark: SparkSession, root: str, cities=("Oskeby", "Caldon")) -> DataFrame:
    """Staff per dept for the listed cities only; every dept keeps its row."""
    wide = _staff(spark, root).groupBy("dept").pivot("city", list(cities)).count()
    return wide.select("dept", *[F.col(f"`{c}`").alias(c.lower()) for c in cities])


def dept_country_pivot_multi(spark: SparkSession, root: str) -> DataFrame:
    """Change rows per city, one column per (dept, country) pair present, named dept_country."""
    changes = read_table(spark, root, "staff_changes")
    pair = F.when(F.col("dept").isNotNull() & F.col("country").isNotNull(),
                  F.concat_ws("_", "dept", "country"))
    keyed = changes.withColumn("_pair", pair)
    heads = reshape.present_values(keyed, "_pair")
    return keyed.groupBy("city").pivot("_pair", heads).agg(F.count(F.lit(1)))


def unpivot_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Age and salary of each staff row as (col_name, col_value) rows, NULLs kept."""
    return reshape.unpivot_to_long(_staff(spark, root), ["staff_id"], ["age", "salary"], "bigint")


def salary_rank(spark: SparkSession, root: str) -> DataFrame:
    """Salary rank, position, department maximum and gap to it, within each dept.

    Ranks come from a (dept, salary) histogram rather than a window over each
    department, so no task has to hold a whole department.
    """
    ranked = histogram_rank(_staff(spark, root), "dept", "salary", "staff_id", descending=True)
    return ranked.select(
        "staff_id", "dept", "salary", F.col("_group_max").alias("dept_max"),
        (F.col("_group_max") - F.col("salary")).alias("gap"),
        F.col("_rank").alias("sal_rank"), F.col("_row_number").alias("row_no"))


def top_paid_per_dept(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Staff ranked in the top ``n`` salaries of their dept (ties kept), second rank flagged.

    The rank filter lets Spark cut each dept to its top rows before the shuffle.
    """
    order = Window.partitionBy("dept").orderBy(F.desc("salary"))
    return (_staff(spark, root).filter(F.col("salary").isNotNull())
            .withColumn("sal_rank", F.rank().over(order))
            .filter(F.col("sal_rank") <= n)
            .select("dept", "sal_rank", "staff_id", "salary", (F.col("sal_rank") == 2).alias("nth2")))


def change_join_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows each join kind returns when roster rows meet change rows by staff_id."""
    return join_row_counts(_staff(spark, root), read_table(spark, root, "staff_changes"), "staff_id")


def change_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """A unique, increasing (not consecutive) bigint per change row, without a shuffle."""
    return read_table(spark, root, "staff_changes").select(
        "change_id", F.monotonically_increasing_id().alias("surrogate"))


def dept_city_grid(spark: SparkSession, root: str, busy_at: int = 5) -> DataFrame:
    """Every (dept, city) pair of present values with its staff count, zero when none."""
    grid = reshape.count_grid(_staff(spark, root), "dept", "city", "staff")
    return grid.withColumn("busy", F.col("staff") >= busy_at)


def scd1_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The roster after applying the latest change per key (no history), as a new table."""
    merged = dimensions.scd1_upsert(
        _staff(spark, root), read_table(spark, root, "staff_changes"), ["staff_id"],
        replaced=["name", "city", "country", "dept", "salary"], order_by=CHANGE_ORDER,
        stamp=("updated_at", "changed_at"))
    target = work_dir(spark, "staff-scd1")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _normalized_changes(spark, root) -> DataFrame:
    return _latest_changes(spark, root).select(
        "staff_id", F.lower(F.trim("name")).alias("name"), "city")


def scd2_initialize(spark: SparkSession, root: str) -> DataFrame:
    """A type-2 dimension opened from the roster on the load date."""
    base = _staff(spark, root).select("staff_id", F.lower(F.trim("name")).alias("name"), "city")
    return dimensions.scd2_initialize(base, SCD2_INIT_DATE)


def change_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each changed key labelled new, changed or unchanged against the open dimension rows."""
    return dimensions.classify_changes(read_table(spark, root, "staff_dim"),
                                       _normalized_changes(spark, root), "staff_id", ["name", "city"])


def scd2_apply(spark: SparkSession, root: str) -> DataFrame:
    """The dimension after the latest changes, written as a new table and read back."""
    dim = dimensions.scd2_apply(read_table(spark, root, "staff_dim"),
                                _normalized_changes(spark, root), "staff_id", ["name", "city"],
                                SCD2_APPLY_DATE)
    target = work_dir(spark, "staff-scd2")
    dim.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def mask_columns(spark: SparkSession, root: str) -> DataFrame:
    """The roster with names cut to an initial, salaries to 10,000 bands, logins to days."""
    use_utc(spark)
    return _staff(spark, root).select(
        "staff_id", initial_mask("name").alias("name_mask"), "age",
        floor_to_multiple("salary", 10000).alias("salary_band"), "dept", "city", "country",
        utc_date("last_login").alias("last_login_day"))


def name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Names cleaned by the registered SQL function, with length and initials."""
    fn = register_name_cleaner(spark)
    view = "staff_names_" + fn
    _staff(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT staff_id, name_clean, CAST(char_length(name_clean) AS INT) AS name_chars,
               array_join(transform(split(name_clean, ' '), p -> upper(substr(p, 1, 1))), '')
                 AS initials
        FROM (SELECT staff_id, {fn}(name) AS name_clean FROM {view})""")


STAFF_ABOVE_AVERAGE_SQL = """
SELECT s.staff_id, s.dept, s.salary, d.dept_avg
FROM {staff} s
JOIN (SELECT dept, avg(salary) AS dept_avg FROM {staff} GROUP BY dept) d ON s.dept = d.dept
WHERE s.dept IN (SELECT dept FROM (SELECT dept, avg(salary) AS a FROM {staff} GROUP BY dept) t
                 WHERE a > (SELECT avg(salary) FROM {staff}))
"""


def sql_views(spark: SparkSession, root: str, use_global: bool = False) -> DataFrame:
    """Staff of departments paid above the overall average, via SQL over registered views.

    The roster is registered as a session view and as a global view; the same
    statement runs against either.
    """
    staff = _staff(spark, root)
    staff.createOrReplaceTempView("staff_roster")
    staff.createOrReplaceGlobalTempView("staff_roster")
    name = "global_temp.staff_roster" if use_global else "staff_roster"
    return spark.sql(STAFF_ABOVE_AVERAGE_SQL.format(staff=name))


def set_ops(spark: SparkSession, root: str) -> DataFrame:
    """Roster ids against ids open in the type-2 dimension: both, roster only, dimension only."""
    open_ids = read_table(spark, root, "staff_dim").filter(F.col("is_active") == "Y")
    return membership(_staff(spark, root), open_ids, "staff_id",
                      labels=("both", "staff_only", "dim_only"))


def subtract_keep_dups(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows whose key has no change; every row of a changed key is removed."""
    return subtract_keys(read_table(spark, root, "staff_dim"),
                         read_table(spark, root, "staff_changes"), ["staff_id"])


def single_file_export(spark: SparkSession, root: str) -> DataFrame:
    """The roster as one CSV file with a header, ordered by staff_id, read back as text."""
    use_utc(spark)
    target = work_dir(spark, "staff-export") + "/staff.csv"
    export.single_csv(spark, _staff(spark, root), target, order_by=["staff_id"])
    return export.read_csv_text(spark, target)


def partitioned_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Staff written partitioned by country and dept, served back through an external table.

    Also saves a managed table bucketed and sorted by staff_id and replaces its
    rows by INSERT OVERWRITE; both live in a database created under the shared
    folder.
    """
    base = work_dir(spark, "staff-catalog")
    db = "quarry_" + base.rsplit("-", 1)[-1]
    staff = _staff(spark, root)
    staff.write.mode("errorifexists").partitionBy("country", "dept").parquet(f"{base}/files")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{base}/db'")
    spark.sql(f"CREATE TABLE {db}.staff_ext USING parquet LOCATION '{base}/files'")
    spark.catalog.recoverPartitions(f"{db}.staff_ext")
    (staff.write.bucketBy(8, "staff_id").sortBy("staff_id").format("parquet")
     .saveAsTable(f"{db}.staff_bucketed"))
    cols = ", ".join(staff.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {db}.staff_bucketed SELECT {cols} FROM {db}.staff_ext")
    described = [r[0] for r in catalog_description(spark, f"{db}.staff_ext").collect()]
    if described != ["country", "dept"]:
        raise RuntimeError(f"external table has partition columns {described}")
    by_path = spark.sql(f"SELECT count(*) FROM parquet.`{base}/files`").first()[0]
    by_table = spark.sql(f"SELECT count(*) FROM {db}.staff_ext").first()[0]
    if by_path != by_table:
        raise RuntimeError(f"folder holds {by_path} rows, external table shows {by_table}")
    return spark.sql(f"SELECT country, dept, count(*) AS staff FROM {db}.staff_ext GROUP BY country, dept")


OPTIONAL = ["age", "salary", "city", "country", "last_login"]


def complete_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the staff rows without gaps as a table; per department, how many rows are complete, placed or blank."""
    base = work_dir(spark, "staff-complete")
    staff = _staff(spark, root)
    table = "staff_complete_" + base.rsplit("-", 1)[-1]
    staff.dropna("any", subset=OPTIONAL).write.option("path", f"{base}/data").saveAsTable(table)
    filled = sum(F.col(c).isNotNull().cast("int") for c in OPTIONAL)
    return staff.groupBy("dept").agg(
        F.count("*").alias("staff"), F.count_if(filled == len(OPTIONAL)).alias("complete"),
        F.count_if(F.col("city").isNotNull() & F.col("country").isNotNull()).alias("placed"), F.count_if(filled == 0).alias("blank"))


COMPLETE_PUBLISH_SQL = """
SELECT dept, count(*) AS staff,
       count(*) FILTER (WHERE age IS NOT NULL AND salary IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND last_login IS NOT NULL) AS complete,
       count(*) FILTER (WHERE city IS NOT NULL AND country IS NOT NULL) AS placed,
       count(*) FILTER (WHERE coalesce(CAST(age AS VARCHAR), CAST(salary AS VARCHAR), city, country, CAST(last_login AS VARCHAR)) IS NULL) AS blank
FROM staff GROUP BY dept
"""


def catalog_description(spark: SparkSession, db_table: str) -> DataFrame:
    """Partition columns of a catalog table, from ``DESCRIBE TABLE EXTENDED``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {db_table}").collect()
    parts, in_parts = [], False
    for r in described:
        name = (r["col_name"] or "").strip()
        if name == "# Partition Information":
            in_parts = True
            continue
        if in_parts:
            if not name or name.startswith("#"):
                if parts:
                    break
                continue
            parts.append(name)
    return spark.createDataFrame([(p,) for p in parts], "partition_column string")


def folder_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Query a partitioned Parquet folder directly by path, with no table registered."""
    return spark.sql(f"SELECT country, dept, count(*) AS staff FROM parquet.`{folder}` GROUP BY country, dept")


# DuckDB statements of the same results, used to check the jobs above.
GEO_ROLLUP_SQL = """
SELECT country, city, CAST(grouping(country, city) AS INTEGER) AS level, count(*) AS staff,
       count(age) AS ages, CAST(sum(age) AS BIGINT) AS total_age
FROM staff GROUP BY ROLLUP (country, city)
"""

GEO_CUBE_SQL = """
SELECT country, city, dept, CAST(grouping(country, city, dept) AS INTEGER) AS grouping,
       count(*) AS staff, avg(salary) AS mean_salary
FROM staff GROUP BY CUBE (country, city, dept)
"""

DEPT_PIVOT_SQL = """
SELECT country,
       CAST(sum(salary) FILTER (WHERE dept = 'fin') AS BIGINT) AS fin,
       CAST(sum(salary) FILTER (WHERE dept = 'hr') AS BIGINT) AS hr,
       CAST(sum(salary) FILTER (WHERE dept = 'it') AS BIGINT) AS it,
       CAST(sum(salary) FILTER (WHERE dept = 'legal') AS BIGINT) AS legal,
       CAST(sum(salary) FILTER (WHERE dept = 'mgmt') AS BIGINT) AS mgmt,
       CAST(sum(salary) FILTER (WHERE dept = 'ops') AS BIGINT) AS ops
FROM staff GROUP BY country
"""

DEPT_PIVOT_VALUES_SQL = """
SELECT dept, nullif(count(*) FILTER (WHERE city = 'Oskeby'), 0) AS oskeby,
       nullif(count(*) FILTER (WHERE city = 'Caldon'), 0) AS caldon
FROM staff GROUP BY dept
"""

UNPIVOT_NUMBERS_SQL = """
SELECT staff_id, 'age' AS col_name, CAST(age AS BIGINT) AS col_value FROM staff
UNION ALL SELECT staff_id, 'salary', salary FROM staff
"""

SALARY_RANK_SQL = """
SELECT staff_id, dept, salary, max(salary) OVER (PARTITION BY dept) AS dept_max,
       max(salary) OVER (PARTITION BY dept) - salary AS gap,
       CAST(rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS INTEGER) AS sal_rank,
       CAST(row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, staff_id) AS INTEGER)
         AS row_no
FROM staff
"""

TOP_PAID_PER_DEPT_SQL = """
SELECT dept, sal_rank, staff_id, salary, sal_rank = 2 AS nth2
FROM (SELECT dept, staff_id, salary,
             CAST(rank() OVER (PARTITION BY dept ORDER BY salary DESC) AS INTEGER) AS sal_rank
      FROM staff WHERE salary IS NOT NULL)
WHERE sal_rank <= 3
"""

CHANGE_JOIN_REPORT_SQL = """
SELECT 'inner' AS kind, (SELECT count(*) FROM staff s JOIN staff_changes c ON s.staff_id = c.staff_id) AS rows
UNION ALL SELECT 'left', (SELECT count(*) FROM staff s LEFT JOIN staff_changes c ON s.staff_id = c.staff_id)
UNION ALL SELECT 'right', (SELECT count(*) FROM staff s RIGHT JOIN staff_changes c ON s.staff_id = c.staff_id)
UNION ALL SELECT 'full', (SELECT count(*) FROM staff s FULL JOIN staff_changes c ON s.staff_id = c.staff_id)
UNION ALL SELECT 'semi', (SELECT count(*) FROM staff s
                          WHERE EXISTS (SELECT 1 FROM staff_changes c WHERE c.staff_id = s.staff_id))
UNION ALL SELECT 'anti', (SELECT count(*) FROM staff s
                          WHERE NOT EXISTS (SELECT 1 FROM staff_changes c WHERE c.staff_id = s.staff_id))
UNION ALL SELECT 'cross', (SELECT count(*) FROM staff) * (SELECT count(*) FROM staff_changes)
"""

DEPT_CITY_GRID_SQL = """
WITH d AS (SELECT DISTINCT dept FROM staff WHERE dept IS NOT NULL),
     c AS (SELECT DISTINCT city FROM staff WHERE city IS NOT NULL)
SELECT d.dept, c.city, count(s.staff_id) AS staff, count(s.staff_id) >= 5 AS busy
FROM d CROSS JOIN c LEFT JOIN staff s ON s.dept = d.dept AND s.city = c.city
GROUP BY 1, 2
"""

_LATEST_CHANGE = """SELECT * FROM staff_changes
    QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY changed_at DESC, change_id DESC) = 1"""

SCD1_UPSERT_SQL = f"""
WITH x AS ({_LATEST_CHANGE})
SELECT coalesce(s.staff_id, x.staff_id) AS staff_id,
       CASE WHEN x.staff_id IS NOT NULL THEN x.name ELSE s.name END AS name,
       s.age,
       CASE WHEN x.staff_id IS NOT NULL THEN x.salary ELSE s.salary END AS salary,
       CASE WHEN x.staff_id IS NOT NULL THEN x.dept ELSE s.dept END AS dept,
       CASE WHEN x.staff_id IS NOT NULL THEN x.city ELSE s.city END AS city,
       CASE WHEN x.staff_id IS NOT NULL THEN x.country ELSE s.country END AS country,
       s.last_login,
       CASE WHEN x.staff_id IS NOT NULL THEN x.changed_at ELSE s.updated_at END AS updated_at
FROM staff s FULL JOIN x ON s.staff_id = x.staff_id
"""

SCD2_INITIALIZE_SQL = """
SELECT staff_id, lower(trim(name)) AS name, city, DATE '2024-03-04' AS s_dt,
       DATE '9999-12-31' AS e_dt, 'Y' AS is_active
FROM staff
"""

_NORMALIZED_CHANGE = f"SELECT staff_id, lower(trim(name)) AS name, city FROM ({_LATEST_CHANGE})"

CHANGE_CLASSIFY_SQL = f"""
WITH x AS ({_NORMALIZED_CHANGE}), o AS (SELECT * FROM staff_dim WHERE is_active = 'Y')
SELECT x.staff_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.staff_id = x.staff_id) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM o WHERE o.staff_id = x.staff_id
                         AND o.name IS NOT DISTINCT FROM x.name
                         AND o.city IS NOT DISTINCT FROM x.city) THEN 'unchanged'
            ELSE 'changed' END AS status
FROM x
"""

SCD2_APPLY_SQL = f"""
WITH x AS ({_NORMALIZED_CHANGE}), o AS (SELECT * FROM staff_dim WHERE is_active = 'Y'),
chg AS (SELECT o.staff_id, o.s_dt FROM o JOIN x ON o.staff_id = x.staff_id
        WHERE o.name IS DISTINCT FROM x.name OR o.city IS DISTINCT FROM x.city),
opens AS (SELECT x.* FROM x WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.staff_id = x.staff_id)
          OR x.staff_id IN (SELECT staff_id FROM chg))
SELECT d.staff_id, d.name, d.city, d.s_dt,
       CASE WHEN c.staff_id IS NOT NULL THEN DATE '2024-04-01' ELSE d.e_dt END AS e_dt,
       CASE WHEN c.staff_id IS NOT NULL THEN 'N' ELSE d.is_active END AS is_active
FROM staff_dim d LEFT JOIN chg c ON d.staff_id = c.staff_id AND d.s_dt = c.s_dt AND d.is_active = 'Y'
UNION ALL
SELECT staff_id, name, city, DATE '2024-04-01', DATE '9999-12-31', 'Y' FROM opens
"""

MASK_COLUMNS_SQL = """
SELECT staff_id, substr(trim(name), 1, 1) || '***' AS name_mask, age,
       CAST(floor(salary / 10000) * 10000 AS BIGINT) AS salary_band, dept, city, country,
       CAST(last_login AS DATE) AS last_login_day
FROM staff
"""

NAME_NORMALIZE_SQL = """
WITH c AS (SELECT staff_id,
                  nfc_normalize(lower(regexp_replace(trim(nfc_normalize(name), ' \t\n\r'), '\\s+', ' ', 'g')))
                    AS name_clean
           FROM staff)
SELECT staff_id, name_clean, CAST(length(name_clean) AS INTEGER) AS name_chars,
       array_to_string(list_transform(string_split(name_clean, ' '), lambda p: upper(p[1])), '') AS initials
FROM c
"""

SQL_VIEWS_SQL = STAFF_ABOVE_AVERAGE_SQL.format(staff="staff")

SET_OPS_SQL = """
WITH a AS (SELECT DISTINCT staff_id FROM staff),
     b AS (SELECT DISTINCT staff_id FROM staff_dim WHERE is_active = 'Y')
SELECT coalesce(a.staff_id, b.staff_id) AS staff_id,
       CASE WHEN a.staff_id IS NOT NULL AND b.staff_id IS NOT NULL THEN 'both'
            WHEN a.staff_id IS NOT NULL THEN 'staff_only' ELSE 'dim_only' END AS membership
FROM a FULL JOIN b ON a.staff_id = b.staff_id
"""

SUBTRACT_KEEP_DUPS_SQL = """
SELECT * FROM staff_dim WHERE staff_id NOT IN (SELECT staff_id FROM staff_changes)
"""

SINGLE_FILE_EXPORT_SQL = """
SELECT CAST(staff_id AS VARCHAR) AS staff_id, name, CAST(age AS VARCHAR) AS age,
       CAST(salary AS VARCHAR) AS salary, dept, city, country,
       strftime(last_login, '%Y-%m-%dT%H:%M:%S.%fZ') AS last_login,
       strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS updated_at
FROM staff
"""

PARTITIONED_CATALOG_SQL = "SELECT country, dept, count(*) AS staff FROM staff GROUP BY country, dept"


DB_LIMITS = {"name": 10, "city": 30}


def db_isolate_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which change rows a constrained staff table accepts, and why the others are rejected.

    Target: staff_id primary key, name varchar(10) not null, city varchar(30),
    salary. Rows are judged in order of changed_at, then change_id.
    """
    from quarry.operators.quarantine import judge
    changes = read_table(spark, root, "staff_changes")
    judged = judge(changes, "staff_id", CHANGE_ORDER, ["name"], DB_LIMITS)
    return judged.select("change_id", "staff_id", "outcome", "reason")


def it_staff_reload(spark: SparkSession, root: str) -> DataFrame:
    """The rows a truncating reload puts into the staff table of the 'it' department."""
    return _staff(spark, root).filter(F.col("dept") == "it").select("staff_id", "name", "country")


DB_ISOLATE_SQL = """
WITH j AS (SELECT *, CASE WHEN name IS NULL THEN 'null_name'
                          WHEN length(name) > 10 OR coalesce(length(city), 0) > 30 THEN 'too_long' END AS r
           FROM staff_changes),
f AS (SELECT staff_id, arg_min(change_id, (changed_at, change_id)) AS first_id FROM j WHERE r IS NULL GROUP BY 1)
SELECT j.change_id, j.staff_id,
       CASE WHEN coalesce(r, CASE WHEN j.change_id = f.first_id THEN NULL ELSE 'duplicate_key' END) IS NULL
            THEN 'written' ELSE 'rejected' END AS outcome,
       coalesce(r, CASE WHEN j.change_id = f.first_id THEN NULL ELSE 'duplicate_key' END) AS reason
FROM j LEFT JOIN f ON j.staff_id = f.staff_id
"""

IT_RELOAD_SQL = "SELECT staff_id, name, country FROM staff WHERE dept = 'it'"


def dim_quality(spark: SparkSession, root: str) -> DataFrame:
    """Validity problems of the type-2 dimension, one row per key and kind of problem.

    Kinds: ``bad_interval`` (e_dt not after s_dt), ``overlap`` (a version starts
    before the previous one ends), ``multiple_open`` (more than one 'Y' row) and
    ``open_not_last`` (an open row that is not the key's latest version).
    Windows run per key, which holds a handful of versions.
    """
    dim = read_table(spark, root, "staff_dim")
    by_key = Window.partitionBy("staff_id")
    ordered = by_key.orderBy("s_dt")
    flagged = dim.select(
        "staff_id",
        (F.col("e_dt") <= F.col("s_dt")).alias("bad_interval"),
        (F.col("s_dt") < F.lag("e_dt").over(ordered)).alias("overlap"),
        ((F.col("is_active") == "Y") & (F.count(F.when(F.col("is_active") == "Y", 1)).over(by_key) > 1))
        .alias("multiple_open"),
        ((F.col("is_active") == "Y") & (F.col("s_dt") < F.max("s_dt").over(by_key))).alias("open_not_last"))
    kinds = ["bad_interval", "overlap", "multiple_open", "open_not_last"]
    problems = flagged.select("staff_id", F.explode(F.array(*[
        F.when(F.col(k), F.lit(k)) for k in kinds])).alias("problem")).filter(F.col("problem").isNotNull())
    return problems.groupBy("staff_id", "problem").agg(F.count("*").alias("rows"))


DIM_QUALITY_SQL = """
WITH f AS (SELECT staff_id,
                  e_dt <= s_dt AS bad_interval,
                  coalesce(s_dt < lag(e_dt) OVER (PARTITION BY staff_id ORDER BY s_dt), false) AS overlap,
                  is_active = 'Y' AND count(*) FILTER (WHERE is_active = 'Y') OVER (PARTITION BY staff_id) > 1
                    AS multiple_open,
                  is_active = 'Y' AND s_dt < max(s_dt) OVER (PARTITION BY staff_id) AS open_not_last
           FROM staff_dim),
p AS (SELECT staff_id, 'bad_interval' AS problem FROM f WHERE bad_interval
      UNION ALL SELECT staff_id, 'overlap' FROM f WHERE overlap
      UNION ALL SELECT staff_id, 'multiple_open' FROM f WHERE multiple_open
      UNION ALL SELECT staff_id, 'open_not_last' FROM f WHERE open_not_last)
SELECT staff_id, problem, count(*) AS rows FROM p GROUP BY 1, 2
"""


def daily_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Per batch day, the latest change of each staff id that day: the set a daily load applies.

    Ties on changed_at go to the greatest change_id. One partial aggregate per
    (day, staff_id), so a busy id is no hot spot.
    """
    changes = read_table(spark, root, "staff_changes")
    return latest_per_key(changes, ["batch_day", "staff_id"], CHANGE_ORDER).select(*changes.columns)


DAILY_CHANGE_SET_SQL = """
SELECT * FROM staff_changes
QUALIFY row_number() OVER (PARTITION BY batch_day, staff_id ORDER BY changed_at DESC, change_id DESC) = 1
"""


def payroll_history(spark: SparkSession, root: str) -> DataFrame:
    """Headcount, payroll, joiners and leavers of every department on each day on which staff changed."""
    use_utc(spark)
    return payroll_by_day(read_table(spark, root, "staff"), read_table(spark, root, "staff_changes"))


def payroll_by_day(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """The history that ``changes`` make of ``roster``, the state before them, at the end of each day with changes.

    A person's last change of a day counts, nulls included. Each move is booked as a departure from the old state
    and an arrival in the new one; running sums over the days, a few rows per department, give the history.
    """
    state = F.struct("dept", F.coalesce("salary", F.lit(0)).alias("salary"))
    latest = (changes.groupBy("staff_id", F.to_date("changed_at").alias("day"))
              .agg(F.max_by(state, F.struct("changed_at", "change_id")).alias("new")))
    opening = roster.select("staff_id", F.lit(None).cast("date").alias("day"), state.alias("new"))
    moves = opening.unionByName(latest).withColumn("old", F.lag("new").over(Window.partitionBy("staff_id").orderBy("day")))
    moved = (F.col("day").isNotNull() & ~F.col("old.dept").eqNullSafe(F.col("new.dept"))).cast("int")
    booked = lambda side, sign: F.struct(
        F.col(f"{side}.dept").alias("dept"), F.lit(sign).alias("heads"), (F.col(f"{side}.salary") * sign).alias("pay"),
        (moved if sign > 0 else F.lit(0)).alias("joined"), (moved if sign < 0 else F.lit(0)).alias("left"))
    daily = (moves.select("day", F.inline(F.array(booked("new", 1), booked("old", -1)))).filter("dept is not null")
             .groupBy("dept", "day").agg(*[F.sum(c).alias(c) for c in ("heads", "pay", "joined", "left")]))
    depts = roster.select("dept").unionAll(changes.select("dept")).filter("dept is not null").distinct()
    days = changes.agg(F.collect_set(F.to_date("changed_at"))).scalar()  # a calendar, however many changes there are
    grid = depts.select("dept", F.explode(F.array_append(days, F.lit(None).cast("date"))).alias("day")).alias("g")
    booked_days = daily.alias("d")
    full = grid.join(booked_days, (F.col("g.dept") == F.col("d.dept")) & F.col("g.day").eqNullSafe(F.col("d.day")), "left").select(
        "g.dept", "g.day", *[F.coalesce(F.col(f"d.{c}"), F.lit(0)).alias(c) for c in ("heads", "pay", "joined", "left")])
    so_far = Window.partitionBy("dept").orderBy("day")
    return full.select("day", "dept", F.sum("heads").over(so_far).alias("headcount"), F.sum("pay").over(so_far).alias("payroll"),
                       F.col("joined").alias("joiners"), F.col("left").alias("leavers")).filter("day is not null")


PAYROLL_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT CAST(changed_at AS DATE) AS day FROM staff_changes),
depts AS (SELECT dept FROM staff WHERE dept IS NOT NULL UNION SELECT dept FROM staff_changes WHERE dept IS NOT NULL),
c AS (SELECT staff_id, CAST(changed_at AS DATE) AS day, dept, salary FROM staff_changes
      QUALIFY row_number() OVER (PARTITION BY staff_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_id DESC) = 1),
v AS (SELECT staff_id, DATE '0001-01-01' AS day, dept, salary FROM staff UNION ALL SELECT * FROM c),
spans AS (SELECT *, lead(day, 1, DATE '9999-12-31') OVER w AS until, lag(dept) OVER w AS was FROM v WINDOW w AS (PARTITION BY staff_id ORDER BY day)),
held AS (SELECT d.day, s.dept, count(*) AS headcount, sum(coalesce(salary, 0)) AS payroll,
                count(*) FILTER (s.day = d.day AND s.was IS DISTINCT FROM s.dept) AS joiners
         FROM days d JOIN spans s ON s.day <= d.day AND d.day < s.until GROUP BY 1, 2),
gone AS (SELECT day, was AS dept, count(*) AS leavers FROM spans WHERE was IS NOT NULL AND was IS DISTINCT FROM dept GROUP BY 1, 2)
SELECT day, dept, coalesce(headcount, 0) AS headcount, CAST(coalesce(payroll, 0) AS BIGINT) AS payroll,
       coalesce(joiners, 0) AS joiners, coalesce(leavers, 0) AS leavers
FROM days CROSS JOIN depts LEFT JOIN held USING (day, dept) LEFT JOIN gone USING (day, dept)
"""
