"""Configured lists as one array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_list(df: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame holding the sorted distinct non-null values of ``column``.

    Used to expand configured lists (cities, brands, phrases) per row instead
    of a cartesian join. The lists are what people configure by hand.
    """
    return df.where(F.col(column).isNotNull()).agg(F.array_sort(F.collect_set(column)).alias(column))
