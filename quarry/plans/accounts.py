"""Bank account operations: recoding, pivots, folds, latest values, dates and lateness.

Rows may be landed twice (identical, same ``op_id``); each operation counts once.
``op_kind`` is the operation trimmed and lower-cased (NULL stays NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import map_lookup, normalized_kind, wall_clock
from quarry.operators.neighbors import centred_mean, with_neighbors
from quarry.operators.relational import latest_per_key
from quarry.session import use_utc, work_dir
from quarry.sources.tables import read_table, stream_table
from quarry.streaming import history, sinks

# Operation categories; the second label is spelled as the downstream reports expect.
OP_CATEGORIES = {"debit": "transactional", "credit": "transactional", "view": "non-transctional"}
PIVOT_KINDS = ["credit", "debit", "view", "other"]


def distinct_ops(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Each operation once, with ``op_kind``; ``where`` filters before the de-duplicating shuffle.

    Re-landed copies are identical rows, so filtering first keeps the result and
    shuffles only the rows a job needs.
    """
    ops = read_table(spark, root, "account_ops").withColumn("op_kind", normalized_kind("operation"))
    if where is not None:
        ops = ops.filter(where)
    return ops.dropDuplicates(["op_id"])


def op_category(spark: SparkSession, root: str) -> DataFrame:
    """Each operation recoded through the category dictionary (NULL when not listed)."""
    return distinct_ops(spark, root).select(
        "op_id", "accno", "operation", "amount",
        map_lookup("op_kind", OP_CATEGORIES).alias("category"))


def trailing_spend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """At each debit, the account's debits so far (arrival order) dated in the last 7 days.

    Exact and skew-safe without pairing rows: each debit adds its amount to the
    buckets of its own day and the next ``days - 1`` days; a running sum over a
    bucket in arrival order (recorded_at, op_id), read at the debit's own-day
    row, is the spend it saw. Buckets are (account, day), so a busy account is
    spread over its days.
    """
    use_utc(spark)
    debits = (distinct_ops(spark, root, (F.col("op_kind") == "debit") & F.col("amount").isNotNull())
              .select("op_id", "accno", "amount", "recorded_at", F.to_date("op_ts").alias("day")))
    spread = debits.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"))
    bucket = Window.partitionBy("accno", "bucket_day").orderBy("recorded_at", "op_id", "k")
    return (spread.withColumn("bucket_day", F.date_add("day", F.col("k")))
            .withColumn("spend_7d", F.sum("amount").over(
                bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter(F.col("k") == 0)
            .select("op_id", "accno", "day", "spend_7d"))


def credit_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Centred 3-credit moving average per account (half up) and gap to the largest credit.

    Neighbouring credits are found within (account, hour) pieces and across their
    edges, so a very busy account is spread over its hours instead of one task.
    """
    credits = distinct_ops(spark, root, (F.col("op_kind") == "credit") & F.col("amount").isNotNull())
    largest = credits.groupBy("accno").agg(F.max("amount").alias("_max"))
    paired = with_neighbors(credits, "accno", ["op_ts", "op_id"], "amount", F.date_trunc("hour", "op_ts"))
    return (paired.withColumn("moving_avg", F.round(centred_mean("amount")).cast("bigint"))
            .join(largest, "accno")
            .select("op_id", "accno", "amount", "moving_avg", (F.col("_max") - F.col("amount")).alias("gap")))


def op_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Amount per account, one column per known operation kind plus one for the rest."""
    kind = F.when(F.col("op_kind").isin(*PIVOT_KINDS[:3]), F.col("op_kind")).otherwise("other")
    return (distinct_ops(spark, root).withColumn("_kind", kind)
            .groupBy("accno").pivot("_kind", PIVOT_KINDS).agg(F.sum("amount")))


def key_folds(spark: SparkSession, root: str) -> DataFrame:
    """Per-account count, sum and sorted amounts of (accno, amount) pairs, and share of all."""
    pairs = distinct_ops(spark, root, F.col("amount").isNotNull()).select("accno", "amount")
    grand = pairs.agg(F.sum("amount")).scalar()
    return (pairs.groupBy("accno")
            .agg(F.count("*").alias("pairs"), F.sum("amount").alias("total"),
                 F.sort_array(F.collect_list("amount")).alias("amounts"))
            .withColumn("share", F.col("total") / grand))


def last_op(spark: SparkSession, root: str) -> DataFrame:
    """The latest operation of each account by event time (ties: greatest op_id)."""
    latest = latest_per_key(distinct_ops(spark, root), ["accno"], ["op_ts", "op_id"])
    return latest.select("accno", F.col("op_id").alias("last_op_id"),
                         F.col("operation").alias("last_operation"),
                         F.col("amount").alias("last_amount"), F.col("op_ts").alias("last_ts"))


def lookup_busiest(spark: SparkSession, root: str) -> DataFrame:
    """Every operation of the account with most operations (ties: smallest accno).

    The busiest key is a scalar subquery, so the lookup stays one distributed plan.
    """
    ops = distinct_ops(spark, root)
    busiest = (ops.groupBy("accno").agg(F.count("*").alias("n"))
               .orderBy(F.desc("n"), "accno").limit(1).select("accno").scalar())
    return ops.filter(F.col("accno") == busiest).select("op_id", "accno", "operation", "amount", "op_ts")


def timestamp_normalize(spark: SparkSession, root: str, zone: str = "Asia/Kolkata") -> DataFrame:
    """Operation times as wall-clock time in ``zone``, truncated to the hour, with both dates."""
    use_utc(spark)
    local = wall_clock("op_ts", zone)
    return distinct_ops(spark, root).select(
        "op_id", "op_ts", local.alias("local_ts"),
        F.date_trunc("hour", local).cast("timestamp_ntz").alias("local_hour"),
        F.to_date("op_ts").alias("utc_day"), F.to_date(local).alias("local_day"))


def day_parse_format(spark: SparkSession, root: str) -> DataFrame:
    """The text operation day parsed, checked against the event time and reformatted."""
    use_utc(spark)
    day = F.try_to_date(F.col("op_day"), "dd-MM-yyyy")
    return distinct_ops(spark, root).select(
        "op_id", day.alias("day"), F.date_format(day, "yyyy-MM-dd").alias("iso_day"),
        F.date_format(day, "EEEE").alias("weekday"), F.add_months(day, 1).alias("next_month"),
        F.coalesce(day == F.to_date("op_ts"), F.lit(False)).alias("consistent"))


def late_arrivals(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """Per UTC event day: operations, those recorded over an hour late, and the worst delay."""
    use_utc(spark)
    delay_us = F.unix_micros("recorded_at") - F.unix_micros("op_ts")
    return (distinct_ops(spark, root)
            .withColumn("_delay", delay_us)
            .groupBy(F.to_date("op_ts").alias("day"))
            .agg(F.count("*").alias("ops"),
                 F.count(F.when(F.col("_delay") > late_after_s * 1_000_000, 1)).alias("late"),
                 F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))


def daily_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming debit and credit totals per account and UTC day, kept current in update mode.

    Re-landed copies are dropped by operation id. Nothing here has a watermark, so an
    operation revises its day however late it lands.
    """
    use_utc(spark)
    ops = (stream_table(spark, root, "account_ops")
           .withColumn("op_kind", normalized_kind("operation"))
           .filter(F.col("op_kind").isin("debit", "credit") & F.col("amount").isNotNull())
           .dropDuplicates(["op_id"]))
    totals = (ops.groupBy("accno", F.window("op_ts", "1 day").alias("d"))
              .agg(F.sum(F.when(F.col("op_kind") == "debit", F.col("amount")).otherwise(0)).alias("debits"),
                   F.sum(F.when(F.col("op_kind") == "credit", F.col("amount")).otherwise(0)).alias("credits"))
              .select("accno", F.col("d.start").alias("day_start"), "debits", "credits"))
    out = work_dir(spark, "account-daily")
    sinks.to_batches(totals, f"{out}/batches", f"{out}/checkpoint", "update", "account_daily_totals")
    return sinks.latest_from_batches(spark, f"{out}/batches", ["accno", "day_start"])


def holder_history(spark: SparkSession, root: str, interval: str = "1 second") -> DataFrame:
    """Type-2 history of account holders, kept current from the stream of counter operations."""
    use_utc(spark)
    out = work_dir(spark, "account-holders")
    history.keep(stream_table(spark, root, "counter_ops", max_files_per_trigger=1), f"{out}/holders", f"{out}/checkpoint", interval)
    return history.current(spark, f"{out}/holders")


# DuckDB statements of the same results, used to check the jobs above.
HOLDER_HISTORY_SQL = """
WITH o AS (SELECT accno, lower(trim(holder, ' ')) AS holder, CAST(op_ts AS DATE) AS day, op_ts, op_id FROM counter_ops),
d AS (SELECT * FROM o WHERE holder <> '' QUALIFY row_number() OVER (PARTITION BY accno, day ORDER BY op_ts DESC, op_id DESC) = 1),
v AS (SELECT * FROM d QUALIFY holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY accno ORDER BY day))
SELECT accno, holder, day AS s_dt, coalesce(lead(day) OVER w, DATE '9999-12-31') AS e_dt,
       CASE WHEN lead(day) OVER w IS NULL THEN 'Y' ELSE 'N' END AS is_active
FROM v WINDOW w AS (PARTITION BY accno ORDER BY day)
"""

_OPS = "SELECT *, lower(trim(operation)) AS op_kind FROM (SELECT DISTINCT * FROM account_ops)"

OP_CATEGORY_SQL = f"""
SELECT op_id, accno, operation, amount,
       CASE op_kind WHEN 'debit' THEN 'transactional' WHEN 'credit' THEN 'transactional'
                    WHEN 'view' THEN 'non-transctional' END AS category
FROM ({_OPS})
"""

TRAILING_SPEND_SQL = f"""
WITH d AS (SELECT op_id, accno, amount, CAST(op_ts AS DATE) AS day, recorded_at FROM ({_OPS})
           WHERE op_kind = 'debit' AND amount IS NOT NULL)
SELECT a.op_id, a.accno, a.day, CAST(sum(b.amount) AS BIGINT) AS spend_7d
FROM d a JOIN d b ON a.accno = b.accno
 AND (b.recorded_at < a.recorded_at OR (b.recorded_at = a.recorded_at AND b.op_id <= a.op_id))
 AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2, 3
"""

CREDIT_MOVING_AVG_SQL = f"""
WITH c AS (SELECT * FROM ({_OPS}) WHERE op_kind = 'credit' AND amount IS NOT NULL)
SELECT op_id, accno, amount,
       CAST(round(avg(amount) OVER (PARTITION BY accno ORDER BY op_ts, op_id
                                    ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)) AS BIGINT) AS moving_avg,
       max(amount) OVER (PARTITION BY accno) - amount AS gap
FROM c
"""

OP_PIVOT_SQL = f"""
SELECT accno,
       CAST(sum(amount) FILTER (WHERE op_kind = 'credit') AS BIGINT) AS credit,
       CAST(sum(amount) FILTER (WHERE op_kind = 'debit') AS BIGINT) AS debit,
       CAST(sum(amount) FILTER (WHERE op_kind = 'view') AS BIGINT) AS view,
       CAST(sum(amount) FILTER (WHERE op_kind IS NULL OR op_kind NOT IN ('credit', 'debit', 'view'))
            AS BIGINT) AS other
FROM ({_OPS}) GROUP BY accno
"""

KEY_FOLDS_SQL = f"""
WITH p AS (SELECT accno, amount FROM ({_OPS}) WHERE amount IS NOT NULL)
SELECT accno, count(*) AS pairs, CAST(sum(amount) AS BIGINT) AS total, list_sort(list(amount)) AS amounts,
       sum(amount) / (SELECT sum(amount) FROM p) AS share
FROM p GROUP BY accno
"""

LAST_OP_SQL = f"""
SELECT accno, op_id AS last_op_id, operation AS last_operation, amount AS last_amount, op_ts AS last_ts
FROM ({_OPS}) QUALIFY row_number() OVER (PARTITION BY accno ORDER BY op_ts DESC, op_id DESC) = 1
"""

LOOKUP_BUSIEST_SQL = f"""
WITH o AS ({_OPS}),
b AS (SELECT accno FROM o GROUP BY accno ORDER BY count(*) DESC, accno LIMIT 1)
SELECT op_id, accno, operation, amount, op_ts FROM o WHERE accno = (SELECT accno FROM b)
"""

TIMESTAMP_NORMALIZE_SQL = f"""
SELECT op_id, op_ts, timezone('Asia/Kolkata', op_ts) AS local_ts,
       date_trunc('hour', timezone('Asia/Kolkata', op_ts)) AS local_hour,
       CAST(op_ts AS DATE) AS utc_day, CAST(timezone('Asia/Kolkata', op_ts) AS DATE) AS local_day
FROM ({_OPS})
"""

DAY_PARSE_FORMAT_SQL = f"""
WITH o AS (SELECT op_id, op_ts, CAST(try_strptime(op_day, '%d-%m-%Y') AS DATE) AS day FROM ({_OPS}))
SELECT op_id, day, strftime(day, '%Y-%m-%d') AS iso_day, dayname(day) AS weekday,
       CAST(day + INTERVAL 1 MONTH AS DATE) AS next_month,
       coalesce(day = CAST(op_ts AS DATE), false) AS consistent
FROM o
"""

LATE_ARRIVALS_SQL = f"""
WITH o AS (SELECT op_ts, epoch_us(recorded_at) - epoch_us(op_ts) AS delay FROM ({_OPS}))
SELECT CAST(op_ts AS DATE) AS day, count(*) AS ops, count(*) FILTER (WHERE delay > 3600000000) AS late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_s
FROM o GROUP BY 1
"""

DAILY_TOTALS_STREAM_SQL = f"""
SELECT accno, CAST(CAST(op_ts AS DATE) AS TIMESTAMPTZ) AS day_start,
       CAST(coalesce(sum(amount) FILTER (WHERE op_kind = 'debit'), 0) AS BIGINT) AS debits,
       CAST(coalesce(sum(amount) FILTER (WHERE op_kind = 'credit'), 0) AS BIGINT) AS credits
FROM ({_OPS}) WHERE op_kind IN ('debit', 'credit') AND amount IS NOT NULL
GROUP BY 1, 2
"""
