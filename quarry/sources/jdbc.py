"""Database tables over JDBC: partitioned reads, appends and truncating reloads.

Connector-specific sources (Cassandra, Kafka) are reached through the same
generic reader when their packages are on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Scan a table; with a numeric partition column the scan is split into parallel range reads."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows; each task writes its partition in its own transaction."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def truncate_reload(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Empty ``table`` and load ``df`` while keeping its definition (columns, types, keys).

    ``df`` must not be derived from ``table`` itself: the truncate runs first.
    """
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=dict(properties or {})))


def read_connector(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Batch read through a connector format (``kafka``, ``org.apache.spark.sql.cassandra``...)."""
    return spark.read.format(fmt).options(**options).load()
