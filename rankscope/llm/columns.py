"""Add results to rows without touching the caller's other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def others(docs: DataFrame, *names: str) -> list[str]:
    """The columns of ``docs`` that are not named like one of ``names``, which Spark compares without regard to case."""
    left_out = {name.lower() for name in names}
    return [c for c in docs.columns if c.lower() not in left_out]


def packed(names: list[str]) -> Column:
    """The named columns as one struct, so that helper columns beside it may have any name."""
    return F.struct(*[F.col(f"`{name}`") for name in names]) if names else F.struct(F.lit(1).alias("none"))


def with_results(docs: DataFrame, found: Column, results: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """``docs`` with the columns that ``results`` derives from ``found``, which is computed once per row.

    Input columns named like a result are replaced; all others stay as they
    are, whatever their names, because ``found`` lies beside the whole input row.
    """
    both = docs.select(F.struct("*").alias("row"), found.alias("found"))
    new = results(F.col("found"))
    kept = [F.col("row").getField(name).alias(name) for name in others(docs, *new)]
    return both.select(*kept, *[column.alias(name) for name, column in new.items()])
