"""Landed message-bus records: de-duplication of re-deliveries and payload decoding.

A landed topic table has one row per delivered record: ``msg_partition``,
``msg_offset``, ``topic``, ``msg_key``, ``msg_value`` (UTF-8 JSON, single or double
quoted) and ``msg_ts`` (arrival). A record landed twice shows up as identical rows
with the same (partition, offset); a producer retry repeats a payload under a new
offset and is a record of its own.

Decoding is declarative (``from_json`` with a declared schema, ``try_`` casts and
patterns), so it runs inside whole-stage code generation and works the same on a
batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["msg_partition", "msg_offset"]

# Payload times are written as day-month-year-hour-minute, in UTC.
PAYLOAD_TIME_FORMAT = "dd-MM-yyyy-HH-mm"
PAYLOAD_TIME_PATTERN = r"^\d{2}-\d{2}-\d{4}-\d{2}-\d{2}$"
DIGITS = r"^[0-9]+$"

TRADE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("time", T.StringType()),
])
HOST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("start_time", T.StringType()),
])
LOGIN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("host_id", T.StringType()),
])


def distinct_records(msgs: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset): re-deliveries are identical, keep any."""
    return msgs.dropDuplicates(RECORD_KEY)


def payload_text(value: str | Column = "msg_value") -> Column:
    """The binary payload as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def json_object(text: Column, schema: str | T.DataType) -> Column:
    """The text parsed by ``schema`` if it is exactly one JSON object (single or double quotes); else null.

    The text is wrapped in an object that ends with its own checksum, so text after the object, or brackets
    that would close the wrapping, are noticed.
    """
    parsed = _wrapped(text, schema)
    return F.when(parsed["end"] == F.crc32(text), parsed["v"])


def _wrapped(text: Column, schema: str | T.DataType) -> Column:
    """The text parsed as value ``v`` of an object whose ``end`` is the text's checksum."""
    shape = schema if isinstance(schema, str) else schema.simpleString()
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":'), F.crc32(text).cast("string"), F.lit("}")),
                       f"struct<v: {shape}, end: bigint>")


def with_payload(records: DataFrame, schema: T.DataType) -> DataFrame:
    """Add the payload text as ``raw`` and its ``json_object`` as ``_p``, parsing each payload once.

    Spark moves a filter on parsed fields below a plain column and parses again for every field that the filter
    names. It can't move one below a generator, so the parsed object passes through one.
    """
    raw = payload_text()
    parsed = records.select("*", raw.alias("raw"), F.inline(F.array(_wrapped(raw, schema))).alias("_v", "_end"))
    return parsed.withColumn("_p", F.when(F.col("_end") == F.crc32("raw"), F.col("_v"))).drop("_v", "_end")


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (single or double quotes), with nothing after it."""
    return json_object(text, "map<string,string>").isNotNull()


def parse_payload_time(text: Column) -> Column:
    """A ``dd-MM-yyyy-HH-mm`` UTC text as a timestamp; NULL when it does not match.

    The offset is appended so the result does not depend on the session zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")),
                                F.lit(PAYLOAD_TIME_FORMAT + "Z"))
    return F.when(text.rlike(PAYLOAD_TIME_PATTERN), parsed)


def digit_id(text: Column) -> Column:
    """A digit-string id as bigint; NULL for anything else."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def decode_trades(records: DataFrame) -> DataFrame:
    """Typed trade columns and a ``valid`` flag for every record.

    Valid trades have a non-null symbol (``id``, case kept), a side that trimmed
    and lower-cased is buy or sell, a JSON integer amount and a payload time.
    ``profit`` is the amount, negated for sells.
    """
    records = with_payload(records, TRADE_SCHEMA)
    raw, p = F.col("raw"), F.col("_p")
    side = F.lower(F.trim(p["type"]))
    amount = p["amount"]
    event_time = parse_payload_time(p["time"])
    valid = (p["id"].isNotNull() & side.isin("buy", "sell")
             & amount.isNotNull() & event_time.isNotNull())
    return records.select(
        "msg_partition", "msg_offset", "msg_ts",
        p["id"].alias("symbol"),
        side.alias("side"),
        amount.alias("amount"),
        F.when(side == "sell", -amount).otherwise(amount).alias("profit"),
        event_time.alias("event_time"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        raw,
    )


def trade_fault(text: Column) -> Column:
    """The first fault that keeps a payload from being a valid trade: unreadable, id, type, amount or time; null if none."""
    p = json_object(text, TRADE_SCHEMA)
    known_side = F.lower(F.trim(p["type"])).isin("buy", "sell")
    return (F.when(~F.coalesce(is_json_object(text), F.lit(False)), "unreadable").when(p["id"].isNull(), "id")
            .when(~F.coalesce(known_side, F.lit(False)), "type").when(p["amount"].isNull(), "amount")
            .when(parse_payload_time(p["time"]).isNull(), "time"))


def valid_trades(msgs: DataFrame) -> DataFrame:
    """Distinct records decoded as trades, invalid ones left out.

    The de-duplicating shuffle moves only the record key, payload and arrival
    time; parsing then runs spread over the shuffle's partitions, whatever the
    layout of the landed files.
    """
    return (decode_trades(distinct_records(msgs.select(*RECORD_KEY, "msg_value", "msg_ts")))
            .filter("valid")
            .select("msg_partition", "msg_offset", "symbol", "side", "amount", "profit",
                    "event_time", F.col("msg_ts").alias("arrival_time")))


def decode_hosts(records: DataFrame) -> DataFrame:
    """Typed host-start columns and a ``valid`` flag (digit id and a payload time)."""
    records = with_payload(records, HOST_SCHEMA)
    raw, p = F.col("raw"), F.col("_p")
    host_id = digit_id(p["id"])
    start_time = parse_payload_time(p["start_time"])
    return records.select(
        "msg_partition", "msg_offset", "msg_ts",
        host_id.alias("host_id"),
        p["type"].alias("type"),
        p["service"].alias("service"),
        start_time.alias("start_time"),
        F.coalesce(host_id.isNotNull() & start_time.isNotNull(), F.lit(False)).alias("valid"),
        raw,
    )


def valid_hosts(msgs: DataFrame) -> DataFrame:
    """Distinct valid host starts, parsed after the de-duplicating shuffle."""
    return (decode_hosts(distinct_records(msgs.select(*RECORD_KEY, "msg_value", "msg_ts")))
            .filter("valid").drop("valid", "raw"))


def decode_logins(records: DataFrame) -> DataFrame:
    """Typed login columns and a ``valid`` flag (digit ids and a payload time)."""
    records = with_payload(records, LOGIN_SCHEMA)
    raw, p = F.col("raw"), F.col("_p")
    staff_id = digit_id(p["id"])
    host_id = digit_id(p["host_id"])
    login_time = parse_payload_time(p["login"])
    valid = staff_id.isNotNull() & host_id.isNotNull() & login_time.isNotNull()
    return records.select(
        "msg_partition", "msg_offset", "msg_ts",
        staff_id.alias("staff_id"),
        p["user"].alias("user"),
        host_id.alias("host_id"),
        login_time.alias("login_time"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        raw,
    )


def valid_logins(msgs: DataFrame) -> DataFrame:
    """Distinct valid logins, parsed after the de-duplicating shuffle."""
    return (decode_logins(distinct_records(msgs.select(*RECORD_KEY, "msg_value", "msg_ts")))
            .filter("valid").drop("valid", "raw"))
