"""Reusable column expressions, all JVM-side built-ins."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_kind(c: str | Column) -> Column:
    """Trimmed, lower-cased label; NULL stays NULL."""
    return F.lower(F.trim(col_of(c)))


def map_lookup(c: str | Column, mapping: dict) -> Column:
    """Recode a column through a literal dictionary; NULL when the value is not mapped.

    The map is a literal inside the plan, so it suits small, fixed dictionaries; a
    large dictionary belongs in a table joined by key.
    """
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items())
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), col_of(c).cast("timestamp_ntz")))


def wall_clock(c: str | Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as a timestamp without zone."""
    return F.convert_timezone(None, F.lit(zone), col_of(c).cast("timestamp_ntz"))


def floor_to_multiple(c: str | Column, step: int) -> Column:
    """Round down to a multiple of ``step``; NULL stays NULL."""
    x = col_of(c)
    return (F.floor(x / F.lit(step)) * F.lit(step)).cast("bigint")


def initial_mask(c: str | Column, suffix: str = "***") -> Column:
    """First character of the trimmed text followed by a fixed suffix."""
    return F.concat(F.substring(F.trim(col_of(c)), 1, 1), F.lit(suffix))


def half_up(c: str | Column, scale: int = 0) -> Column:
    """Round half up (away from zero at .5), as SQL ``round`` does."""
    return F.round(col_of(c), scale)
