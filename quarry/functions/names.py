"""A user-defined name cleaner that SQL can call, vectorized with Arrow batches."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.types import StringType
from pyspark.sql.functions import pandas_udf


def clean_name_text(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs collapsed to one space, lower case."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    text = " ".join(text.split()).lower()
    return unicodedata.normalize("NFC", text)


@pandas_udf(StringType())
def clean_name(names: pd.Series) -> pd.Series:
    return names.map(clean_name_text, na_action="ignore")


def register_name_cleaner(spark: SparkSession, sql_name: str = "clean_name") -> str:
    """Register the cleaner under ``sql_name`` for use in SQL and ``F.expr``."""
    from quarry.session import ship_package
    ship_package(spark)
    spark.udf.register(sql_name, clean_name)
    return sql_name
