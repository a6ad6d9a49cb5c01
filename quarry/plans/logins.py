"""Host starts and staff logins landed from the message bus, joined with the staff roster.

Valid logins carry digit-string staff and host ids and a payload login time;
valid host starts a digit-string host id and a payload start time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nearest import with_nearest
from quarry.session import use_utc, work_dir
from quarry.sources.messages import decode_hosts, distinct_records, valid_hosts, valid_logins
from quarry.sources.tables import read_table, stream_table
from quarry.streaming import sinks, upsert
from quarry.streaming.topics import stream_hosts, stream_logins

JOIN_WATERMARK = "30 minutes"
# One host can receive a quarter of all logins; inner joins spread each host over this many tasks.
JOIN_SALTS = 8
LOGIN_KEYS = ["staff_id", "host_id", "login_time"]


def logins(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return valid_logins(read_table(spark, root, "login_msgs"))


def _login_stream(spark: SparkSession, root: str, time_col: str = "msg_ts",
                  delay: str = "1 hour") -> DataFrame:
    use_utc(spark)
    return stream_logins(stream_table(spark, root, "login_msgs"), time_col, delay)


def _host_stream(spark: SparkSession, root: str, time_col: str = "msg_ts",
                 delay: str = "1 hour") -> DataFrame:
    use_utc(spark)
    return stream_hosts(stream_table(spark, root, "host_msgs"), time_col, delay)


def _roster(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Roster columns for a stream-static join; Spark broadcasts them if their files are small."""
    return read_table(spark, root, "staff").select(*cols)


def staff_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Stream-static join of valid logins with the roster's name and department."""
    staff = _roster(spark, root, "staff_id", "name", "dept")
    stream = _login_stream(spark, root).join(staff, "staff_id").select(
        "msg_partition", "msg_offset", "staff_id", "name", "dept", "host_id", "login_time")
    out = work_dir(spark, "login-enrich")
    sinks.to_parquet(stream, f"{out}/data", f"{out}/checkpoint", "login_staff_enrich")
    return spark.read.parquet(f"{out}/data")


def unknown_staff(spark: SparkSession, root: str) -> DataFrame:
    """Stream-preserving outer join: every valid login, flagged when the roster lacks its id."""
    staff = _roster(spark, root, "staff_id", "name").withColumn("_known", F.lit(True))
    stream = _login_stream(spark, root).join(staff, "staff_id", "left").select(
        "msg_partition", "msg_offset", "staff_id", "name",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"))
    out = work_dir(spark, "login-unknown")
    sinks.to_parquet(stream, f"{out}/data", f"{out}/checkpoint", "login_unknown_staff")
    return spark.read.parquet(f"{out}/data")


def last_login_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The roster's last_login kept current from the login stream, one table version per batch."""
    out = work_dir(spark, "login-upsert")
    table = f"{out}/staff"
    upsert.seed(read_table(spark, root, "staff"), table)
    q = (_login_stream(spark, root).writeStream
         .foreachBatch(upsert.upsert_writer(table, upsert.latest_login_merge))
         .option("checkpointLocation", f"{out}/checkpoint").queryName("login_last_login_upsert")
         .trigger(availableNow=True).start())
    sinks.finish(q)
    return upsert.current_version(spark, table).select("staff_id", "name", "last_login")


def session_windows(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each employee's logins grouped into sessions closed by 30 minutes without a login.

    Spark joins two sessions whose gap equals the gap duration; a gap of 30 minutes
    or more must start a new session, so the window gap is one microsecond (the
    timestamp resolution) shorter and the session end adds it back.
    """
    gap_us = gap_minutes * 60_000_000 - 1
    sessions = (_login_stream(spark, root, "login_time", "3 days")
                .dropDuplicates(LOGIN_KEYS)
                .groupBy("staff_id", F.session_window("login_time", f"{gap_us} microseconds").alias("s"))
                .agg(F.count("*").alias("logins"), F.collect_set("host_id").alias("_hosts"))
                .select("staff_id", F.col("s.start").alias("session_start"),
                        (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "logins",
                        F.size("_hosts").cast("bigint").alias("hosts")))
    out = work_dir(spark, "login-sessions")
    sinks.to_batches(sessions, f"{out}/batches", f"{out}/checkpoint", "complete", "login_session_windows")
    return sinks.last_batch(spark, f"{out}/batches")


def dedup_daily(spark: SparkSession, root: str) -> DataFrame:
    """Logins per host and UTC day after dropping repeats within an hour of arrival."""
    deduped = _login_stream(spark, root).dropDuplicatesWithinWatermark(LOGIN_KEYS).select(*LOGIN_KEYS)
    out = work_dir(spark, "login-dedup")
    sinks.to_parquet(deduped, f"{out}/data", f"{out}/checkpoint", "login_dedup")
    return (spark.read.parquet(f"{out}/data")
            .groupBy("host_id", F.to_date("login_time").alias("day"))
            .agg(F.count("*").alias("logins"), F.count_distinct("staff_id").alias("staff")))


def host_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid logins per host in 1-hour windows sliding every 15 minutes, repeats included."""
    return (logins(spark, root)
            .groupBy("host_id", F.window("login_time", "1 hour", "15 minutes").alias("w"))
            .agg(F.count("*").alias("logins"))
            .select("host_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "logins"))


def host_latest_start(spark: SparkSession, root: str) -> DataFrame:
    """Latest start per host with its type and service and the count of distinct starts.

    Undecodable host records are written to a quarantine with their raw text.
    Two partial aggregations: first one row per (host, start), then per host.
    """
    use_utc(spark)
    decoded = decode_hosts(distinct_records(read_table(spark, root, "host_msgs")))
    out = work_dir(spark, "host-state")
    decoded.filter(~F.col("valid")).select("msg_partition", "msg_offset", "msg_ts", "raw") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    starts = (decoded.filter("valid")
              .groupBy("host_id", "start_time")
              .agg(F.max_by(F.struct("type", "service"),
                            F.struct("msg_partition", "msg_offset")).alias("payload")))
    return (starts.groupBy("host_id")
            .agg(F.max_by(F.struct("start_time", "payload"), "start_time").alias("last"),
                 F.count("*").alias("starts"))
            .select("host_id", F.col("last.start_time").alias("last_start"),
                    F.col("last.payload.type").alias("type"), F.col("last.payload.service").alias("service"),
                    "starts"))


def _renamed(hosts: DataFrame, logins_: DataFrame):
    h = hosts.select(F.col("msg_partition").alias("host_partition"), F.col("msg_offset").alias("host_offset"),
                     F.col("host_id").alias("h_host_id"), "service", "start_time")
    lg = logins_.select(F.col("msg_partition").alias("login_partition"),
                        F.col("msg_offset").alias("login_offset"),
                        F.col("host_id").alias("l_host_id"), "staff_id", "login_time")
    return h, lg


def _salted(h: DataFrame, lg: DataFrame, salts: int):
    """Logins spread over ``salts`` by record position; each host start copied once per salt.

    Every login meets exactly one copy of each start of its host, so an inner
    join keeps its rows while a hot host's logins split over ``salts`` tasks.
    """
    lg = lg.withColumn("_salt", F.pmod(F.xxhash64("login_partition", "login_offset"), F.lit(salts)).cast("int"))
    h = h.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return h, lg


def host_login_join(spark: SparkSession, root: str, salts: int = JOIN_SALTS) -> DataFrame:
    """Stream-stream inner equi-join of host starts and logins on host id, many to many."""
    h, lg = _salted(*_renamed(_host_stream(spark, root, "start_time", JOIN_WATERMARK),
                              _login_stream(spark, root, "login_time", JOIN_WATERMARK)), salts)
    joined = h.join(lg, (F.col("h_host_id") == F.col("l_host_id")) & (h["_salt"] == lg["_salt"])).select(
        "host_partition", "host_offset", "login_partition", "login_offset",
        F.col("h_host_id").alias("host_id"), "service", "start_time", "staff_id", "login_time")
    out = work_dir(spark, "host-login")
    sinks.to_parquet(joined, f"{out}/data", f"{out}/checkpoint", "host_login_join")
    return spark.read.parquet(f"{out}/data")


def interval_condition(within: str = "15 minutes"):
    return ((F.col("h_host_id") == F.col("l_host_id"))
            & (F.col("login_time") >= F.col("start_time"))
            & (F.col("login_time") <= F.col("start_time") + F.expr(f"INTERVAL {within}")))


def interval_join(hosts: DataFrame, logins_: DataFrame, how: str = "inner", salts: int = 1) -> DataFrame:
    """Logins on a host within 15 minutes after its start; state bounded by both watermarks.

    Both inputs carry event-time watermarks (start_time and login_time), so with
    the time condition Spark can evict state on either side. Inner joins may be
    salted; an outer join keeps one copy of each start and is not.
    """
    h, lg = _renamed(hosts, logins_)
    if how == "inner" and salts > 1:
        h, lg = _salted(h, lg, salts)
        return h.join(lg, interval_condition() & (h["_salt"] == lg["_salt"]), how)
    return h.join(lg, interval_condition(), how)


def host_login_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Time-bounded stream-stream inner join of host starts with the logins that follow them."""
    joined = interval_join(_host_stream(spark, root, "start_time", JOIN_WATERMARK),
                           _login_stream(spark, root, "login_time", JOIN_WATERMARK), salts=JOIN_SALTS).select(
        "host_partition", "host_offset", "login_partition", "login_offset",
        F.col("h_host_id").alias("host_id"), "start_time", "login_time")
    out = work_dir(spark, "host-login-interval")
    sinks.to_parquet(joined, f"{out}/data", f"{out}/checkpoint", "host_login_interval_join")
    return spark.read.parquet(f"{out}/data")


LEFT_JOIN_COLUMNS = ["host_partition", "host_offset", "host_id", "start_time", "login_partition",
                     "login_offset", "staff_id", "login_time"]


def left_interval_join(hosts: DataFrame, logins_: DataFrame) -> DataFrame:
    """Every host start with the logins within 15 minutes after it; unmatched starts once, with nulls."""
    return interval_join(hosts, logins_, "left").select(
        "host_partition", "host_offset", F.col("h_host_id").alias("host_id"), "start_time",
        "login_partition", "login_offset", "staff_id", "login_time")


# DuckDB statements of the same results, used to check the jobs above.
VALID_LOGINS_CTE = """
lrec AS (SELECT * FROM login_msgs
         QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) = 1),
ljs AS (SELECT msg_partition, msg_offset, msg_ts, replace(decode(msg_value), chr(39), '"') AS j FROM lrec),
lobj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM ljs),
lfld AS (SELECT msg_partition, msg_offset, msg_ts, json_extract_string(o, '$.id') AS sid,
                json_extract_string(o, '$.host_id') AS hid, json_extract_string(o, '$.login') AS tm
         FROM lobj),
lg AS (SELECT msg_partition, msg_offset, msg_ts, CAST(sid AS BIGINT) AS staff_id, CAST(hid AS BIGINT) AS host_id,
              try_strptime(tm, '%d-%m-%Y-%H-%M') AS login_time
       FROM lfld
       WHERE regexp_full_match(sid, '[0-9]+') AND regexp_full_match(hid, '[0-9]+')
         AND regexp_full_match(tm, '[0-9]{2}-[0-9]{2}-[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(tm, '%d-%m-%Y-%H-%M') IS NOT NULL)
"""

VALID_HOSTS_CTE = """
hrec AS (SELECT * FROM host_msgs
         QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) = 1),
hjs AS (SELECT msg_partition, msg_offset, msg_ts, replace(decode(msg_value), chr(39), '"') AS j FROM hrec),
hobj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM hjs),
hfld AS (SELECT msg_partition, msg_offset, msg_ts, json_extract_string(o, '$.id') AS hid,
                json_extract_string(o, '$.type') AS type, json_extract_string(o, '$.service') AS service,
                json_extract_string(o, '$.start_time') AS tm
         FROM hobj),
hs AS (SELECT msg_partition, msg_offset, msg_ts, CAST(hid AS BIGINT) AS host_id, type, service,
              try_strptime(tm, '%d-%m-%Y-%H-%M') AS start_time
       FROM hfld
       WHERE regexp_full_match(hid, '[0-9]+')
         AND regexp_full_match(tm, '[0-9]{2}-[0-9]{2}-[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(tm, '%d-%m-%Y-%H-%M') IS NOT NULL)
"""

STAFF_ENRICH_SQL = f"""WITH {VALID_LOGINS_CTE}
SELECT msg_partition, msg_offset, lg.staff_id, name, dept, host_id, login_time
FROM lg JOIN staff s ON lg.staff_id = s.staff_id
"""

UNKNOWN_STAFF_SQL = f"""WITH {VALID_LOGINS_CTE}
SELECT msg_partition, msg_offset, lg.staff_id, name, s.staff_id IS NOT NULL AS known
FROM lg LEFT JOIN staff s ON lg.staff_id = s.staff_id
"""

LAST_LOGIN_UPSERT_SQL = f"""WITH {VALID_LOGINS_CTE},
m AS (SELECT staff_id, max(login_time) AS seen FROM lg GROUP BY staff_id)
SELECT s.staff_id, s.name, CASE WHEN m.seen IS NULL THEN s.last_login
                                WHEN s.last_login IS NULL THEN m.seen
                                ELSE greatest(s.last_login, m.seen) END AS last_login
FROM staff s LEFT JOIN m ON s.staff_id = m.staff_id
"""

SESSION_WINDOWS_SQL = f"""WITH {VALID_LOGINS_CTE},
u AS (SELECT DISTINCT staff_id, host_id, login_time FROM lg),
g AS (SELECT *, CASE WHEN lag(login_time) OVER (PARTITION BY staff_id ORDER BY login_time) IS NULL
                       OR login_time - lag(login_time) OVER (PARTITION BY staff_id ORDER BY login_time)
                          >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM u),
s AS (SELECT *, sum(brk) OVER (PARTITION BY staff_id ORDER BY login_time, host_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT staff_id, min(login_time) AS session_start, max(login_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS logins, count(DISTINCT host_id) AS hosts
FROM s GROUP BY staff_id, sid
"""

DEDUP_DAILY_SQL = f"""WITH {VALID_LOGINS_CTE},
u AS (SELECT DISTINCT staff_id, host_id, login_time FROM lg)
SELECT host_id, CAST(login_time AS DATE) AS day, count(*) AS logins, count(DISTINCT staff_id) AS staff
FROM u GROUP BY 1, 2
"""

HOST_SLIDING_COUNTS_SQL = f"""WITH {VALID_LOGINS_CTE},
x AS (SELECT host_id, unnest(range(CAST(floor((epoch(login_time) - 3600) / 900) AS BIGINT) + 1,
                                   CAST(floor(epoch(login_time) / 900) AS BIGINT) + 1)) AS k
      FROM lg)
SELECT host_id, to_timestamp(k * 900) AS window_start, to_timestamp(k * 900 + 3600) AS window_end,
       count(*) AS logins
FROM x GROUP BY host_id, k
"""

HOST_LATEST_START_SQL = f"""WITH {VALID_HOSTS_CTE},
per_start AS (SELECT host_id, start_time, arg_max(type, (msg_partition, msg_offset)) AS type,
                     arg_max(service, (msg_partition, msg_offset)) AS service
              FROM hs GROUP BY host_id, start_time)
SELECT host_id, max(start_time) AS last_start, arg_max(type, start_time) AS type,
       arg_max(service, start_time) AS service, count(*) AS starts
FROM per_start GROUP BY host_id
"""

HOST_LOGIN_JOIN_SQL = f"""WITH {VALID_HOSTS_CTE}, {VALID_LOGINS_CTE}
SELECT hs.msg_partition AS host_partition, hs.msg_offset AS host_offset, lg.msg_partition AS login_partition,
       lg.msg_offset AS login_offset, hs.host_id, service, start_time, staff_id, login_time
FROM hs JOIN lg ON hs.host_id = lg.host_id
"""

HOST_LOGIN_INTERVAL_JOIN_SQL = f"""WITH {VALID_HOSTS_CTE}, {VALID_LOGINS_CTE}
SELECT hs.msg_partition AS host_partition, hs.msg_offset AS host_offset, lg.msg_partition AS login_partition,
       lg.msg_offset AS login_offset, hs.host_id, start_time, login_time
FROM hs JOIN lg ON hs.host_id = lg.host_id
 AND login_time BETWEEN start_time AND start_time + INTERVAL 15 MINUTE
"""

HOST_LOGIN_LEFT_JOIN_SQL = f"""WITH {VALID_HOSTS_CTE}, {VALID_LOGINS_CTE}
SELECT hs.msg_partition AS host_partition, hs.msg_offset AS host_offset, hs.host_id, start_time,
       lg.msg_partition AS login_partition, lg.msg_offset AS login_offset, staff_id, login_time
FROM hs LEFT JOIN lg ON hs.host_id = lg.host_id
 AND login_time BETWEEN start_time AND start_time + INTERVAL 15 MINUTE
"""


def staff_version_at_login(spark: SparkSession, root: str) -> DataFrame:
    """Each valid login with the type-2 staff version valid on the login's UTC day.

    A point-in-time join: equal staff_id and s_dt <= day < e_dt. A login with no
    valid version keeps NULL attributes; if versions overlap, the latest start
    wins (a partial aggregate per login, so no login group is large).
    """
    from quarry.operators.relational import latest_per_key
    lg = logins(spark, root).withColumn("_day", F.to_date("login_time"))
    dim = read_table(spark, root, "staff_dim").select(
        F.col("staff_id").alias("_sid"), "name", "city", "s_dt", "e_dt")
    cond = ((lg["staff_id"] == dim["_sid"]) & (dim["s_dt"] <= lg["_day"]) & (lg["_day"] < dim["e_dt"]))
    matched = lg.join(dim, cond, "left").select(
        "msg_partition", "msg_offset", "staff_id", "login_time", "name", "city", "s_dt")
    return latest_per_key(matched, ["msg_partition", "msg_offset"], [F.coalesce("s_dt", F.lit("0001-01-01").cast("date"))])


STAFF_VERSION_AT_LOGIN_SQL = f"""WITH {VALID_LOGINS_CTE},
m AS (SELECT lg.msg_partition, lg.msg_offset, lg.staff_id, lg.login_time, d.name, d.city, d.s_dt
      FROM lg LEFT JOIN staff_dim d ON d.staff_id = lg.staff_id
       AND d.s_dt <= CAST(lg.login_time AS DATE) AND CAST(lg.login_time AS DATE) < d.e_dt)
SELECT * FROM m
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY s_dt DESC NULLS LAST) = 1
"""


def service_usage(spark: SparkSession, root: str) -> DataFrame:
    """Logins, staff and hosts per UTC day and service that the host ran at the moment of the login."""
    use_utc(spark)
    starts = valid_hosts(read_table(spark, root, "host_msgs"))
    return usage_by_service(logins(spark, root), starts)


def usage_by_service(entered: DataFrame, starts: DataFrame) -> DataFrame:
    """Daily use of the service of each host's latest start at or before a login; null if there is none or it names none."""
    start = F.struct("start_time", "msg_partition", "msg_offset", "service")
    both = entered.select(*LOGIN_KEYS).distinct().withColumnRenamed("login_time", "at").unionByName(
        starts.select("host_id", F.col("start_time").alias("at"), start.alias("start")), allowMissingColumns=True)
    hour = F.floor(F.unix_micros("at") / 3_600_000_000)
    return (with_nearest(both, "host_id", "at", hour, ["start"]).filter("staff_id is not null")
            .groupBy(F.col("start.service").alias("service"), F.to_date("at").alias("day"))
            .agg(F.count("*").alias("logins"), F.count_distinct("staff_id").alias("staff"), F.count_distinct("host_id").alias("hosts")))


SERVICE_USAGE_SQL = f"""WITH {VALID_HOSTS_CTE}, {VALID_LOGINS_CTE},
d AS (SELECT DISTINCT staff_id, host_id, login_time FROM lg),
m AS (SELECT d.*, hs.service FROM d LEFT JOIN hs ON hs.host_id = d.host_id AND hs.start_time <= d.login_time
      QUALIFY row_number() OVER (PARTITION BY d.staff_id, d.host_id, d.login_time
                                 ORDER BY start_time DESC NULLS LAST, hs.msg_partition DESC, hs.msg_offset DESC) = 1)
SELECT service, CAST(login_time AS DATE) AS day, count(*) AS logins, count(DISTINCT staff_id) AS staff, count(DISTINCT host_id) AS hosts
FROM m GROUP BY 1, 2
"""
