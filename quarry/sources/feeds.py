"""Bringing deliveries of the same rows in several file formats to one schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import TIMESTAMP_FORMAT, read_json

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "lineSep": "\n", "timestampFormat": TIMESTAMP_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_inferred_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Delimited text with inferred types, brought to ``schema``; texts stay exactly as they are.

    A column of texts that all look like numbers would be inferred as one and lose zeros and spaces, so text
    columns are declared. Delimited text can't tell an empty text from null: a column that can't be null gets
    empty texts, others get null.
    """
    inferred = spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(path).schema
    wanted = {field.name: field for field in schema}
    declared = T.StructType([field if not isinstance(wanted[field.name].dataType, T.StringType) else wanted[field.name] for field in inferred])
    rows = spark.read.options(**CSV_OPTIONS).schema(declared).csv(path)
    return rows.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema])


def merge_feeds(spark: SparkSession, folder: str, schema: T.StructType, never_null: tuple[str, ...] = ("item",)) -> DataFrame:
    """The distinct rows delivered under ``folder`` as ``csv``, ``json``, ``json_array`` and ``orc``, with their ``feed``.

    ``json_array`` holds documents of one array each, which may run over many lines; each is read by one task.
    """
    csv = read_inferred_csv(spark, f"{folder}/csv", schema)
    feeds = {"csv": csv.fillna("", list(never_null)), "json": read_json(spark, f"{folder}/json", schema),
             "json_array": read_json(spark, f"{folder}/json_array", schema, multiline=True), "orc": spark.read.schema(schema).orc(f"{folder}/orc")}
    return reduce(DataFrame.unionByName, [rows.withColumn("feed", F.lit(name)) for name, rows in feeds.items()]).distinct()
