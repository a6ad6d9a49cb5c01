"""A versioned, dept-partitioned staff table: loads, time travel, restore, history, retention.

The load sequence: version 0 creates the table from staff of dept 'it' and
'mgmt'; version 1 appends 'ops'; version 2 overwrites with 'fin'; version 3
appends 'hr'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import versioned
from quarry.operators.relational import latest_per_key
from quarry.session import work_dir
from quarry.sources.tables import read_table

COLUMNS = ["staff_id", "name", "dept", "salary"]
LOADS = [("create", ["it", "mgmt"]), ("append", ["ops"]), ("overwrite", ["fin"]), ("append", ["hr"])]


def load_staff_versions(spark: SparkSession, root: str) -> str:
    """Run the four loads into a new table folder and return its path."""
    staff = read_table(spark, root, "staff").select(*COLUMNS)
    path = work_dir(spark, "staff-versioned")
    for mode, depts in LOADS:
        rows = staff.filter(F.col("dept").isin(*depts))
        if mode == "create":
            versioned.create(spark, rows, path, partition_by=["dept"])
        elif mode == "append":
            versioned.append(spark, rows, path)
        else:
            versioned.overwrite(spark, rows, path)
    return path


def _rows(df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS, F.col("_version").cast("int").alias("version"))


def versioned_load(spark: SparkSession, root: str) -> DataFrame:
    """Current contents after the four loads, with the version that wrote each row."""
    path = load_staff_versions(spark, root)
    return _rows(versioned.read(spark, path, keep_stamps=True))


def versioned_as_of(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """The table as it was at an earlier version."""
    path = load_staff_versions(spark, root)
    return _rows(versioned.read(spark, path, version, keep_stamps=True))


def versioned_restore(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """An old version made current again by writing it as a new version."""
    path = load_staff_versions(spark, root)
    versioned.restore(spark, path, version)
    return _rows(versioned.read(spark, path, keep_stamps=True))


def versioned_history(spark: SparkSession, root: str) -> DataFrame:
    """Operation, rows written, rows visible and load time per version (plus files and bytes)."""
    path = load_staff_versions(spark, root)
    return versioned.history(spark, path)


def versioned_retention(spark: SparkSession, root: str, retain_last: int = 1) -> DataFrame:
    """Versions whose data no retained version needs: listed by a dry run, then dropped."""
    path = load_staff_versions(spark, root)
    listed = versioned.retention(spark, path, retain_last, dry_run=True).collect()
    dropped = versioned.retention(spark, path, retain_last, dry_run=False)
    if sorted(map(tuple, listed)) != sorted(map(tuple, dropped.collect())):
        raise RuntimeError("retention dropped other versions than its dry run listed")
    return dropped


# DuckDB statements of the same results, used to check the jobs above.
VERSIONED_LOAD_SQL = """
SELECT staff_id, name, dept, salary, CASE dept WHEN 'fin' THEN 2 ELSE 3 END AS version
FROM staff WHERE dept IN ('fin', 'hr')
"""

VERSIONED_AS_OF_SQL = """
SELECT staff_id, name, dept, salary, CASE dept WHEN 'ops' THEN 1 ELSE 0 END AS version
FROM staff WHERE dept IN ('it', 'mgmt', 'ops')
"""

VERSIONED_RESTORE_SQL = """
SELECT staff_id, name, dept, salary, 4 AS version FROM staff WHERE dept IN ('it', 'mgmt', 'ops')
"""

VERSIONED_RETENTION_SQL = """
SELECT 0 AS version, count(*) AS rows FROM staff WHERE dept IN ('it', 'mgmt')
UNION ALL SELECT 1, count(*) FROM staff WHERE dept = 'ops'
"""


TRACKED = ["name", "city", "country", "dept", "salary"]


def version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a load of changes altered in the staff table, old next to new."""
    staff = read_table(spark, root, "staff").select("staff_id", *TRACKED)
    latest = latest_per_key(read_table(spark, root, "staff_changes"), ["staff_id"], ["changed_at", "change_id"]).select("staff_id", *TRACKED)
    path = work_dir(spark, "staff-diff")
    versioned.create(spark, staff, path)
    versioned.overwrite(spark, staff.join(latest, "staff_id", "left_anti").unionByName(latest), path)
    return versioned.diff(spark, path, 0, 1, "staff_id", TRACKED)


VERSION_DIFF_SQL = """
WITH c AS (SELECT * FROM staff_changes QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY changed_at DESC, change_id DESC) = 1),
x AS (SELECT c.staff_id, s.staff_id IS NULL AS added, unnest([
        {'k': 'name', 'o': s.name, 'n': c.name}, {'k': 'city', 'o': s.city, 'n': c.city}, {'k': 'country', 'o': s.country, 'n': c.country},
        {'k': 'dept', 'o': s.dept, 'n': c.dept}, {'k': 'salary', 'o': CAST(s.salary AS VARCHAR), 'n': CAST(c.salary AS VARCHAR)}]) AS v
      FROM c LEFT JOIN staff s ON s.staff_id = c.staff_id)
SELECT staff_id, v.k AS column_name, CASE WHEN added THEN 'added' ELSE 'changed' END AS kind, v.o AS old_value, v.n AS new_value
FROM x WHERE v.o IS DISTINCT FROM v.n
"""
