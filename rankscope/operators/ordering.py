"""Distributed 1-based ordinals over a sorted DataFrame.

A window without ``partitionBy`` would move every row into one task. Here
the rows are range-partitioned and sorted, the result is checkpointed so its
partitions are fixed, each row gets its place within its partition, and each
partition's offset comes from a cumulative sum over per-partition counts (one
row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.session import checkpoint_root

_LOCAL_BITS = 33


def with_ordinal(df: DataFrame, *order: Column, name: str = "ordinal") -> DataFrame:
    """``df`` plus ``name`` = 1-based rank in ``order`` (ties get distinct ranks), sorted by it."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    indexed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS)
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    by_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(by_part), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, not by the data.
    ranked = indexed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + 1).cast("int")
    )
    return ranked.drop("_part", "_mid", "_offset").orderBy(name)
