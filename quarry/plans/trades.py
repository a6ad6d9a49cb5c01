"""Trading jobs over the landed ``trade_msgs`` topic and the ``instruments`` table.

Batch jobs decode the distinct records once; streaming jobs read the topic
folder as a file stream, drop re-deliveries and run until the input present is drained (``availableNow``), writing through a
checkpoint under the shared folder so a stopped run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import salted_join
from quarry.session import settle, ship_package, use_utc, work_dir
from quarry.sources.messages import (RECORD_KEY, TRADE_SCHEMA, decode_trades, distinct_records, is_json_object, json_object, payload_text,
                                     valid_trades)
from quarry.sources.tables import read_table, stream_table
from quarry.streaming import lateness, sinks
from quarry.streaming.once import pass_once
from quarry.streaming.topics import REDELIVERY_WINDOW, distinct_stream_records, signed_totals, stream_trades

SEED = 42


def trades(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return valid_trades(read_table(spark, root, "trade_msgs"))


def instruments(spark: SparkSession, root: str) -> DataFrame:
    """The instrument list; Spark broadcasts it by its file size."""
    return read_table(spark, root, "instruments")


def _trade_stream(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades as a stream for jobs that keep totals, each record once however late its copies land."""
    use_utc(spark)
    out = work_dir(spark, "trade-records")
    landed = stream_table(spark, root, "trade_msgs").select(*RECORD_KEY, "msg_value", "msg_ts")
    records = pass_once(landed, out, f"{out}/checkpoint")
    return decode_trades(records.withWatermark("msg_ts", REDELIVERY_WINDOW)).filter("valid").drop("valid", "raw")


def _landed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades as they land, re-deliveries included, for jobs that only append rows.

    Such a job needs no state; ``_once`` drops the re-deliveries when its output is read.
    """
    use_utc(spark)
    return decode_trades(stream_table(spark, root, "trade_msgs")).filter("valid")


def _once(rows: DataFrame, keys=RECORD_KEY) -> DataFrame:
    return rows.dropDuplicates(list(keys))


# ----------------------------------------------------------------- batch analytics

def amount_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of amount and profit, as text."""
    return trades(spark, root).select("amount", "profit").describe()


def approx_distinct(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Exact trade count and an HLL estimate of distinct trading minutes per symbol.

    The sketch (relative standard error about 1.6% at ``lg_k`` 12) merges
    map-side, and keeps exact coupon lists while a group is small, so small
    counts come out exact.
    """
    return (trades(spark, root).groupBy("symbol")
            .agg(F.count("*").alias("trades"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.unix_micros("event_time"), lg_k))
                 .alias("approx_minutes")))


def salted_instrument_join(spark: SparkSession, root: str, salts: int = 8) -> DataFrame:
    """Trades joined to instruments with every key spread over ``salts`` tasks."""
    joined = salted_join(trades(spark, root), read_table(spark, root, "instruments"), ["symbol"], salts)
    return joined.select("msg_partition", "msg_offset", "symbol", "amount", "sector", "lot_size")


def symbol_stats(spark: SparkSession, root: str) -> DataFrame:
    """Moments of trade amounts per symbol (sample variance, population skew and kurtosis)."""
    return (trades(spark, root).groupBy("symbol")
            .agg(F.count("*").alias("trades"), F.count_distinct("amount").alias("distinct_amounts"),
                 F.sum("amount").alias("total"), F.sum_distinct("amount").alias("distinct_total"),
                 F.avg("amount").alias("mean"), F.var_samp("amount").alias("var_samp"),
                 F.stddev_samp("amount").alias("stddev_samp"), F.skewness("amount").alias("skewness"),
                 F.kurtosis("amount").alias("kurtosis"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount")))


def _listed(spark, root) -> DataFrame:
    return trades(spark, root).join(instruments(spark, root), "symbol")


def sector_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Profit by sector and symbol with sector subtotals and a grand total."""
    return (_listed(spark, root).rollup("sector", "symbol")
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("profit").cast("bigint").alias("profit"),
                 F.count("*").alias("trades")))


def side_cube(spark: SparkSession, root: str) -> DataFrame:
    """Amount subtotals for every subset of sector, side and currency."""
    return (_listed(spark, root).cube("sector", "side", "currency")
            .agg(F.grouping_id().cast("int").alias("grouping"), F.sum("amount").cast("bigint").alias("amount"),
                 F.count("*").alias("trades")))


def top_k(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` largest trades by amount, ties by record position, numbered 1..k.

    ``orderBy().limit()`` plans as a per-task top-k merged once; the numbering
    runs over the k rows only.
    """
    order = [F.desc("amount"), F.asc("msg_partition"), F.asc("msg_offset")]
    top = trades(spark, root).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "msg_partition", "msg_offset", "symbol", "side", "amount")


def _uniform(seed: int):
    """A per-record number in [0, 1) from a hash of its position: repeatable on any layout."""
    h = F.xxhash64(F.col("msg_partition"), F.col("msg_offset"), F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """Seeded Bernoulli sample of valid trades without replacement."""
    return (trades(spark, root).sample(withReplacement=False, fraction=fraction, seed=seed)
            .select("msg_partition", "msg_offset", "symbol", "amount"))


def random_split(spark: SparkSession, root: str, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Every valid trade in exactly one weighted part, drawn from a hash of its position.

    Unlike ``randomSplit`` on a recomputed input, the assignment cannot overlap or
    miss rows when upstream partitioning changes between evaluations.
    """
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / sum(weights)
        bounds.append(acc)
    u = _uniform(seed)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    return trades(spark, root).select("msg_partition", "msg_offset", part.cast("int").alias("split"))


def sample_n(spark: SparkSession, root: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, count)`` distinct valid trades at random (top-n by a seeded hash)."""
    return (trades(spark, root).orderBy(_uniform(seed), "msg_partition", "msg_offset").limit(n)
            .select("msg_partition", "msg_offset", "symbol", "amount"))


def json_strict_read(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct payload parsed in fail-fast mode: a malformed one fails the job."""
    return strict_trades(distinct_records(read_table(spark, root, "trade_msgs")))


def strict_trades(records: DataFrame) -> DataFrame:
    """Fields of trade payloads; a payload that isn't one object, or has a value of another type, raises an error."""
    texts = ("id", "type", "time")
    kinds = json_object(payload_text(), f"struct<{', '.join(f'{name}: variant' for name in texts)}>")
    typed = F.lit(True)
    for name in texts:
        typed &= F.coalesce(F.schema_of_variant(kinds[name]).isin("STRING", "VOID"), F.lit(True))
    parsed = F.from_json(payload_text(), TRADE_SCHEMA, {"mode": "FAILFAST"})
    fault = F.when(~is_json_object(payload_text()), "not one JSON object").when(~typed, "a value of another type")
    whole = F.when(fault.isNull(), parsed).otherwise(F.raise_error(F.concat(F.lit("malformed record: "), fault)))
    return records.select(whole.alias("p")).select("p.*")


# ------------------------------------------------- record-by-record lateness windows

def _profit_aggs(trades=None):
    """Signed profit and number of trades; ``trades`` sums numbers that are counted already."""
    return [F.sum("profit").cast("bigint").alias("profit"), (F.count("*") if trades is None else F.sum(trades)).alias("trades")]


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades of the topic stream with their arrival time, once per record."""
    use_utc(spark)
    rows = decode_trades(distinct_stream_records(stream_table(spark, root, "trade_msgs").select(*RECORD_KEY, "msg_value", "msg_ts")))
    return rows.filter("valid").withColumnRenamed("msg_ts", "arrival_time")


def _profit_windows(spark: SparkSession, root: str, closed: bool) -> DataFrame:
    out = work_dir(spark, "trade-profit-windows")
    lateness.replay_stream(_arrivals(spark, root), f"{out}/table", f"{out}/checkpoint", "5 minutes", aggs=_profit_aggs())
    return lateness.replayed_windows(spark, f"{out}/table", _profit_aggs("trades"), closed=closed)


def watermark_delays(spark: SparkSession, root: str) -> DataFrame:
    """How many late trades each watermark delay would lose from the five-minute profit windows."""
    arrived = settle(trades(spark, root).select(*RECORD_KEY, "arrival_time", "event_time"))
    return lateness.delay_needs(arrived)


def profit_window_update(spark: SparkSession, root: str) -> DataFrame:
    """Final signed profit per 5-minute window, trades late by 15 minutes dropped."""
    return _profit_windows(spark, root, closed=False)


def profit_window_append(spark: SparkSession, root: str) -> DataFrame:
    """The 5-minute windows emitted once closed: those ending by the final watermark."""
    return _profit_windows(spark, root, closed=True)


def max_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Largest amount per symbol in 15-minute windows sliding by 5 minutes, late trades dropped."""
    out = work_dir(spark, "trade-max-sliding")
    lateness.replay_stream(_arrivals(spark, root), f"{out}/table", f"{out}/checkpoint", "15 minutes", "5 minutes", ["symbol"],
                           aggs=[F.max("amount").alias("max_amount"), F.count("*").alias("trades")])
    merged = [F.max("max_amount").alias("max_amount"), F.sum("trades").alias("trades")]
    return lateness.replayed_windows(spark, f"{out}/table", merged, ["symbol"]).select(
        "symbol", "window_start", "window_end", "max_amount", "trades")


# --------------------------------------------------------------- streaming jobs

def instrument_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Stream-static inner join: each valid trade with its instrument, late trades included."""
    stream = _landed_trades(spark, root).join(instruments(spark, root), "symbol").select(
        "msg_partition", "msg_offset", "symbol", "side", "amount", "event_time", "company", "sector",
        "currency", (F.col("amount").cast("bigint") * F.col("lot_size")).alias("notional"))
    out = work_dir(spark, "trade-enrich")
    sinks.to_parquet(stream, f"{out}/data", f"{out}/checkpoint", "trade_instrument_enrich")
    return _once(spark.read.parquet(f"{out}/data"))


def unlisted_outer(spark: SparkSession, root: str) -> DataFrame:
    """Stream-preserving left join to instruments, flagging symbols not listed (case matters)."""
    listed = instruments(spark, root).select("symbol", "sector", F.lit(True).alias("_listed"))
    stream = _landed_trades(spark, root).join(listed, "symbol", "left").select(
        "msg_partition", "msg_offset", "symbol", "sector",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"))
    out = work_dir(spark, "trade-unlisted")
    sinks.to_parquet(stream, f"{out}/data", f"{out}/checkpoint", "trade_unlisted_outer")
    return _once(spark.read.parquet(f"{out}/data"))


def message_reencode(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades re-published as keyed JSON messages into a checkpointed message sink."""
    value = F.to_json(F.struct("symbol", "side", "amount", "profit",
                               F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("event_time")))
    stream = _landed_trades(spark, root).select(
        F.col("symbol").cast("binary").alias("key"), value.cast("binary").alias("value"),
        F.col("msg_partition").alias("src_partition"), F.col("msg_offset").alias("src_offset"))
    out = work_dir(spark, "trade-messages")
    sinks.to_parquet(stream, f"{out}/data", f"{out}/checkpoint", "trade_message_reencode")
    return _once(spark.read.parquet(f"{out}/data"), ["src_partition", "src_offset"])


def profit_window_complete(spark: SparkSession, root: str) -> DataFrame:
    """Signed profit per symbol and 5-minute window, re-emitted whole each batch."""
    agg = (_trade_stream(spark, root)
           .groupBy("symbol", F.window("event_time", "5 minutes").alias("w"))
           .agg(*_profit_aggs())
           .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "profit", "trades"))
    out = work_dir(spark, "trade-complete")
    sinks.to_batches(agg, f"{out}/batches", f"{out}/checkpoint", "complete", "trade_profit_window_complete")
    return sinks.last_batch(spark, f"{out}/batches")


PAYLOAD_KEYS = ["symbol", "side", "amount", "event_time"]


def dedup_count(spark: SparkSession, root: str) -> DataFrame:
    """Trades per symbol and side after dropping repeated payloads within an hour of arrival."""
    deduped = (_trade_stream(spark, root)
               .dropDuplicatesWithinWatermark(PAYLOAD_KEYS))
    agg = deduped.groupBy("symbol", "side").agg(F.count("*").alias("trades"),
                                                 F.sum("amount").cast("bigint").alias("amount"))
    out = work_dir(spark, "trade-dedup")
    sinks.to_batches(agg, f"{out}/batches", f"{out}/checkpoint", "update", "trade_dedup_count")
    return sinks.latest_from_batches(spark, f"{out}/batches", ["symbol", "side"])


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Unbounded running net position per symbol, kept current in update mode."""
    agg = signed_totals(_trade_stream(spark, root), "symbol")
    out = work_dir(spark, "trade-running")
    sinks.to_batches(agg, f"{out}/batches", f"{out}/checkpoint", "update", "trade_running_total")
    return sinks.latest_from_batches(spark, f"{out}/batches", ["symbol"])


LARGE_BUYS_SQL = """
SELECT msg_partition, msg_offset, symbol, amount, event_time
FROM {view} WHERE side = 'buy' AND amount >= 100
"""


def sql_large_buys(spark: SparkSession, root: str) -> DataFrame:
    """SQL over a streaming view of decoded trades; the SQL result is what is written."""
    view = "trade_stream_" + work_dir(spark, "v").rsplit("-", 1)[-1]
    _landed_trades(spark, root).createOrReplaceTempView(view)
    result = spark.sql(LARGE_BUYS_SQL.format(view=view))
    out = work_dir(spark, "trade-large-buys")
    sinks.to_parquet(result, f"{out}/data", f"{out}/checkpoint", "trade_sql_large_buys")
    return _once(spark.read.parquet(f"{out}/data"))


def window_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly profit per symbol stored from the stream, then ranked and summed within each day."""
    hourly = (_trade_stream(spark, root)
              .groupBy("symbol", F.window("event_time", "1 hour").alias("w"))
              .agg(F.sum("profit").cast("bigint").alias("profit"))
              .select("symbol", F.col("w.start").alias("hour_start"), "profit"))
    out = work_dir(spark, "trade-hourly")
    sinks.to_batches(hourly, f"{out}/batches", f"{out}/checkpoint", "update", "trade_hourly_profit")
    stored = sinks.latest_from_batches(spark, f"{out}/batches", ["symbol", "hour_start"])
    stored.write.mode("errorifexists").parquet(f"{out}/hourly")
    day = Window.partitionBy("symbol", F.to_date("hour_start"))
    return spark.read.parquet(f"{out}/hourly").select(
        "symbol", "hour_start", "profit",
        F.rank().over(day.orderBy(F.desc("profit"))).alias("day_rank"),
        F.sum("profit").over(day.orderBy("hour_start")
                             .rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("day_running"))


def start_archive_and_counts(spark: SparkSession, source: DataFrame, out: str,
                             which=("archive", "minutes")) -> list:
    """Start the raw archive and the per-minute count on one trade stream, each named and checkpointed.

    Each query has its own checkpoint under ``out``, so either can be stopped and
    restarted alone; ``which`` picks the queries to start.
    """
    queries = []
    if "archive" in which:
        archive = (source.dropDuplicates(RECORD_KEY)
                   .select(*RECORD_KEY, "msg_ts", payload_text().alias("payload")))
        queries.append(sinks.to_parquet(archive, f"{out}/archive", f"{out}/checkpoint-archive",
                                        "trade_raw_archive", wait=False))
    if "minutes" in which:
        counts = (stream_trades(source).groupBy(F.window("event_time", "1 minute").alias("w"))
                  .agg(F.count("*").alias("trades"))
                  .select(F.col("w.start").alias("minute_start"), "trades"))
        queries.append(sinks.to_batches(counts, f"{out}/minutes", f"{out}/checkpoint-minutes", "update",
                                        "trade_minute_counts", wait=False))
    for q in queries:
        sinks.finish(q)
    return queries


def multi_sink(spark: SparkSession, root: str) -> DataFrame:
    """One trade stream feeding a raw archive and a per-minute count, each with its own checkpoint."""
    use_utc(spark)
    out = work_dir(spark, "trade-multi")
    start_archive_and_counts(spark, stream_table(spark, root, "trade_msgs"), out)
    return sinks.latest_from_batches(spark, f"{out}/minutes", ["minute_start"])


class AlertWriter:
    """Per-row sink: each task writes its alerts, one JSON text per line, to a file named by partition and epoch.

    Lines are written as rows arrive. A replayed epoch rewrites the same file, so delivery is
    at-least-once per row and idempotent by record position once read back. ``folder`` is a qualified
    path, so that tasks write to the file system that Spark reads.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.path = f"{self.folder}/alerts-{epoch_id}-{partition_id}.jsonl"
        self.file = None
        return True

    def process(self, row) -> None:
        if self.file is None:
            import pyarrow.fs as pafs
            if self.path.startswith("file:"):
                fs, path = pafs.LocalFileSystem(), "/" + self.path[len("file:"):].lstrip("/")
            else:
                fs, path = pafs.FileSystem.from_uri(self.path)
            self.file = fs.open_output_stream(path)
        self.file.write(row.alert.encode() + b"\n")

    def close(self, error) -> None:
        if self.file is not None:
            self.file.close()


ALERT_SCHEMA = ("msg_partition int, msg_offset bigint, symbol string, side string, amount int, "
                "event_time timestamp")


def large_alerts(spark: SparkSession, root: str, threshold: int = 500) -> DataFrame:
    """Alerts for trades of ``threshold`` units or more through a per-row sink, read back once per record."""
    ship_package(spark)
    out = work_dir(spark, "trade-alerts")
    # Spark writes the times, in UTC, as Python workers would use their machine's zone.
    alert = F.to_json(F.struct("msg_partition", "msg_offset", "symbol", "side", "amount", "event_time"), {"timeZone": "UTC"})
    big = _landed_trades(spark, root).filter(F.col("amount") >= threshold).select(alert.alias("alert"))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/alerts")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    q = (big.writeStream.foreach(AlertWriter(fs.makeQualified(folder).toString()))
         .option("checkpointLocation", f"{out}/checkpoint").queryName("trade_large_alerts")
         .trigger(availableNow=True).start())
    sinks.finish(q)
    delivered = spark.read.schema(ALERT_SCHEMA).json(f"{out}/alerts")
    return delivered.dropDuplicates(RECORD_KEY)


# DuckDB statements of the same results, used to check the jobs above. Payload
# quotes are normalized to double quotes (payload texts hold no apostrophes).
VALID_TRADES_CTE = """
rec AS (SELECT * FROM trade_msgs
        QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY msg_ts) = 1),
js AS (SELECT msg_partition, msg_offset, msg_ts, replace(decode(msg_value), chr(39), '"') AS j FROM rec),
obj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM js),
fld AS (SELECT msg_partition, msg_offset, msg_ts, json_extract_string(o, '$.id') AS symbol,
               lower(trim(json_extract_string(o, '$.type'))) AS side,
               CASE WHEN json_type(o, '$.amount') IN ('UBIGINT', 'BIGINT')
                    THEN TRY_CAST(json_extract_string(o, '$.amount') AS INTEGER) END AS amount,
               json_extract_string(o, '$.time') AS tm
        FROM obj),
trades AS (SELECT msg_partition, msg_offset, msg_ts, symbol, side, amount,
                  CASE WHEN side = 'sell' THEN -amount ELSE amount END AS profit,
                  CASE WHEN regexp_full_match(tm, '[0-9]{2}-[0-9]{2}-[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(tm, '%d-%m-%Y-%H-%M') END AS event_time
           FROM fld
           WHERE symbol IS NOT NULL AND side IN ('buy', 'sell') AND amount IS NOT NULL),
t AS (SELECT * FROM trades WHERE event_time IS NOT NULL)
"""

SALTED_JOIN_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT msg_partition, msg_offset, t.symbol, amount, sector, lot_size
FROM t JOIN instruments i ON t.symbol = i.symbol
"""

SYMBOL_STATS_SQL = f"""WITH {VALID_TRADES_CTE},
m AS (SELECT symbol, avg(amount) AS mu FROM t GROUP BY symbol),
d AS (SELECT t.symbol, amount, amount - mu AS e FROM t JOIN m ON t.symbol = m.symbol)
SELECT symbol, count(*) AS trades, count(DISTINCT amount) AS distinct_amounts,
       CAST(sum(amount) AS BIGINT) AS total, CAST(sum(DISTINCT amount) AS BIGINT) AS distinct_total,
       avg(amount) AS mean, var_samp(amount) AS var_samp, stddev_samp(amount) AS stddev_samp,
       CASE WHEN avg(e * e) > 0 THEN avg(e * e * e) / pow(avg(e * e), 1.5) END AS skewness,
       CASE WHEN avg(e * e) > 0 THEN avg(e * e * e * e) / pow(avg(e * e), 2) - 3 END AS kurtosis,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM d GROUP BY symbol
"""

SECTOR_ROLLUP_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT sector, t.symbol, CAST(grouping(sector, t.symbol) AS INTEGER) AS level,
       CAST(sum(profit) AS BIGINT) AS profit, count(*) AS trades
FROM t JOIN instruments i ON t.symbol = i.symbol GROUP BY ROLLUP (sector, t.symbol)
"""

SIDE_CUBE_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT sector, side, currency, CAST(grouping(sector, side, currency) AS INTEGER) AS grouping,
       CAST(sum(amount) AS BIGINT) AS amount, count(*) AS trades
FROM t JOIN instruments i ON t.symbol = i.symbol GROUP BY CUBE (sector, side, currency)
"""

TOP_K_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT CAST(row_number() OVER (ORDER BY amount DESC, msg_partition, msg_offset) AS INTEGER) AS rank,
       msg_partition, msg_offset, symbol, side, amount
FROM t ORDER BY amount DESC, msg_partition, msg_offset LIMIT 100
"""

_JUDGED = """
j AS (SELECT *, max(event_time) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 15 MINUTE AS wm FROM t)
"""

_FIVE_MINUTE_KEPT = f"""WITH {VALID_TRADES_CTE}, {_JUDGED},
b AS (SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300) AS ws FROM j),
k AS (SELECT * FROM b WHERE wm IS NULL OR ws + INTERVAL 5 MINUTE > wm)
"""

PROFIT_WINDOW_UPDATE_SQL = _FIVE_MINUTE_KEPT + """
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, CAST(sum(profit) AS BIGINT) AS profit,
       count(*) AS trades
FROM k GROUP BY ws
"""

PROFIT_WINDOW_APPEND_SQL = PROFIT_WINDOW_UPDATE_SQL + """
HAVING ws + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM t)
"""

MAX_SLIDING_SQL = f"""WITH {VALID_TRADES_CTE}, {_JUDGED},
x AS (SELECT symbol, amount, wm,
             unnest(range(CAST(floor((epoch(event_time) - 900) / 300) AS BIGINT) + 1,
                          CAST(floor(epoch(event_time) / 300) AS BIGINT) + 1)) AS kk
      FROM j),
k AS (SELECT * FROM x WHERE wm IS NULL OR to_timestamp(kk * 300 + 900) > wm)
SELECT symbol, to_timestamp(kk * 300) AS window_start, to_timestamp(kk * 300 + 900) AS window_end,
       max(amount) AS max_amount, count(*) AS trades
FROM k GROUP BY symbol, kk
"""

INSTRUMENT_ENRICH_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT msg_partition, msg_offset, t.symbol, side, amount, event_time, company, sector, currency,
       CAST(amount AS BIGINT) * lot_size AS notional
FROM t JOIN instruments i ON t.symbol = i.symbol
"""

UNLISTED_OUTER_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT msg_partition, msg_offset, t.symbol, sector, i.symbol IS NOT NULL AS listed
FROM t LEFT JOIN instruments i ON t.symbol = i.symbol
"""

PROFIT_WINDOW_COMPLETE_SQL = f"""WITH {VALID_TRADES_CTE},
b AS (SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300) AS ws FROM t)
SELECT symbol, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(profit) AS BIGINT) AS profit, count(*) AS trades
FROM b GROUP BY symbol, ws
"""

DEDUP_COUNT_SQL = f"""WITH {VALID_TRADES_CTE},
u AS (SELECT DISTINCT symbol, side, amount, event_time FROM t)
SELECT symbol, side, count(*) AS trades, CAST(sum(amount) AS BIGINT) AS amount FROM u GROUP BY symbol, side
"""

RUNNING_TOTAL_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT symbol, CAST(sum(profit) AS BIGINT) AS net,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'buy'), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(amount) FILTER (WHERE side = 'sell'), 0) AS BIGINT) AS sold,
       count(*) AS trades, max(event_time) AS last_event
FROM t GROUP BY symbol
"""

SQL_LARGE_BUYS_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT msg_partition, msg_offset, symbol, amount, event_time FROM t WHERE side = 'buy' AND amount >= 100
"""

WINDOW_ANALYTICS_SQL = f"""WITH {VALID_TRADES_CTE},
h AS (SELECT symbol, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
             CAST(sum(profit) AS BIGINT) AS profit FROM t GROUP BY 1, 2)
SELECT symbol, hour_start, profit,
       CAST(rank() OVER (PARTITION BY symbol, CAST(hour_start AS DATE) ORDER BY profit DESC) AS INTEGER)
         AS day_rank,
       CAST(sum(profit) OVER (PARTITION BY symbol, CAST(hour_start AS DATE) ORDER BY hour_start) AS BIGINT)
         AS day_running
FROM h
"""

MULTI_SINK_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT to_timestamp(floor(epoch(event_time) / 60) * 60) AS minute_start, count(*) AS trades
FROM t GROUP BY 1
"""

LARGE_ALERTS_SQL = f"""WITH {VALID_TRADES_CTE}
SELECT msg_partition, msg_offset, symbol, side, amount, event_time FROM t WHERE amount >= 500
"""


def symbol_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Trading sessions per symbol, split by 30 idle minutes: trades, volume and net position.

    Trades of one symbol and time share a session, so they are summed first, once for all later steps. Sessions are
    found without sorting a whole symbol in one task (the hot symbol holds a tenth of the trades); see ``operators.sessions``.
    """
    from quarry.operators.sessions import with_session_start
    moments = settle(trades(spark, root).groupBy("symbol", "event_time").agg(
        F.count("*").alias("trades"), F.sum("amount").alias("volume"), F.sum("profit").alias("net")))
    s = with_session_start(moments, "symbol", "event_time", ["event_time"], gap_minutes * 60, F.date_trunc("hour", "event_time"))
    return (s.groupBy("symbol", F.col("_session_start").alias("session_start"))
            .agg(F.max("event_time").alias("_last"), *[F.sum(name).alias(name) for name in ("trades", "volume", "net")])
            .select("symbol", "session_start",
                    (F.col("_last") + F.make_dt_interval(mins=F.lit(gap_minutes))).alias("session_end"),
                    "trades", "volume", "net"))


SYMBOL_SESSIONS_SQL = f"""WITH {VALID_TRADES_CTE},
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY symbol ORDER BY event_time, msg_partition, msg_offset)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY event_time, msg_partition, msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT symbol, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS trades, CAST(sum(amount) AS BIGINT) AS volume, CAST(sum(profit) AS BIGINT) AS net
FROM s GROUP BY symbol, sid
"""

WATERMARK_DELAYS_SQL = f"""WITH {VALID_TRADES_CTE},
a AS (SELECT epoch_us(event_time) // 60000000 AS m,
             max(epoch_us(event_time) // 60000000) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t),
n AS (SELECT greatest(coalesce(seen - (m // 5 + 1) * 5 + 1, 0), 0) AS need FROM a)
SELECT CAST(need AS BIGINT) AS delay_minutes, count(*) AS trades,
       CAST(sum(count(*)) OVER () - sum(count(*)) OVER (ORDER BY need) AS BIGINT) AS lost
FROM n GROUP BY need
"""
