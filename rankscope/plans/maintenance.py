"""Upkeep of the stored impressions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope import schemas
from rankscope.operators.numbering import short_rows
from rankscope.sources.positions_store import scan_positions
from rankscope.sources.tables import COLLECTED, MERGED, PARTITION_COLUMN, RUN_COLUMN, read_stored
from rankscope.sources.versions import current_location, file_names, new_version, switch


def without_copies(stored: DataFrame) -> DataFrame:
    """One row of each group equal in all seven stored columns, in the merged partition of its day.

    Rows are dealt by day, run and listing; copies agree in these, so the same
    shuffle brings copies together and keeps each day in a few files. Numbers
    stand for the texts meanwhile. A copy
    that was imported or appended stays before one that the ingest may replace.
    """
    stored, with_texts = short_rows(stored, **schemas.POSITION_TEXTS)
    compared = [c for c in stored.columns if c != RUN_COLUMN]
    rows = stored.select(*compared, F.coalesce(F.col(RUN_COLUMN).startswith(COLLECTED), F.lit(False)).alias("owned"))
    distinct = rows.repartitionByRange(PARTITION_COLUMN, "created_at", "listing").groupBy(*compared).agg(F.min("owned").alias("owned"))
    cleaned = with_texts(distinct).select(*schemas.POSITION_COLUMNS, PARTITION_COLUMN, "owned")
    return cleaned.withColumn(RUN_COLUMN, F.when(F.col("owned"), COLLECTED + MERGED).otherwise(MERGED)).drop("owned")


def compact_history(spark: SparkSession, table: str) -> DataFrame:
    """Remove repeated rows from the stored table and merge its many small files; returns the table.

    The cleaned table is written beside the old one and takes its place in one
    step at the end, so a job that stops halfway changes nothing. If rows were
    stored meanwhile, it fails without effect and can be run again. A table
    that has nothing but merged partitions is left as it is.
    """
    before = current_location(spark, table)
    files = file_names(spark, before)
    merged = (f"/{RUN_COLUMN}={MERGED}/", f"/{RUN_COLUMN}={COLLECTED}{MERGED}/")
    if any(not any(part in name for part in merged) for name in files):
        stored = read_stored(spark, table)
        if stored is None:
            raise ValueError(f"{table} isn't stored by day; import it first")
        version = new_version(spark, table)
        without_copies(stored).write.mode("errorifexists").partitionBy(PARTITION_COLUMN, RUN_COLUMN).parquet(version)
        switch(spark, table, version, before, files)
    return scan_positions(spark, table)
