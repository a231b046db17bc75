"""Shares of a table by row id, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of(id_: Column, parts: int) -> Column:
    """A stable share 0 to ``parts`` - 1 for each id: crc32 of its text, modulo ``parts``. A null id counts as empty text."""
    return F.crc32(F.coalesce(id_.cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(rows: DataFrame, size: int, keys: list[str], seed: int = 7) -> DataFrame:
    """At most ``size`` rows, chosen by a seeded hash of ``keys``; copies in all keys count once.

    A first filter keeps about twice as many distinct keys as needed, so that
    only those are sorted.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 40)) / float(1 << 40)
    # Copies share a draw, so a share of all rows could leave out every key but the most copied ones, or these too.
    total = rows.agg(F.approx_count_distinct(draw)).first()[0]
    drawn = rows.withColumn("_draw", draw).where(F.col("_draw") <= 2.0 * size / max(total, 1) + 1e-9)
    return drawn.dropDuplicates(["_draw"]).orderBy("_draw").limit(size).drop("_draw")
