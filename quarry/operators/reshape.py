"""Pivoting, unpivoting and grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def present_values(df: DataFrame, column: str | Column) -> list:
    """Sorted distinct non-null values of a low-cardinality column (pivot headings)."""
    c = F.col(column) if isinstance(column, str) else column
    return [r[0] for r in df.select(c.alias("_v")).where(F.col("_v").isNotNull())
            .distinct().orderBy("_v").collect()]


def unpivot_to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], cast: str,
                    name_col: str = "col_name", value_col: str = "col_value") -> DataFrame:
    """Columns become (name, value) rows; values share one type, NULLs are kept."""
    typed = df.select(*ids, *[F.col(v).cast(cast).alias(v) for v in values])
    return typed.unpivot(list(ids), list(values), name_col, value_col)


def count_grid(df: DataFrame, row_key: str, col_key: str, count_name: str = "n") -> DataFrame:
    """Counts for every (row_key, col_key) pair of present values, zero where none.

    The few ``row_key`` values are laid onto each distinct ``col_key`` value, and the counts joined to that.
    """
    rows = df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    heads = F.array(*map(F.lit, present_values(df, row_key))).cast(f"array<{df.schema[row_key].dataType.simpleString()}>")
    grid = rows.select(col_key).distinct().withColumn(row_key, F.explode(heads))
    counts = rows.groupBy(row_key, col_key).agg(F.count("*").alias(count_name))
    return grid.join(counts, [row_key, col_key], "left").select(
        row_key, col_key, F.coalesce(count_name, F.lit(0)).cast("bigint").alias(count_name))
