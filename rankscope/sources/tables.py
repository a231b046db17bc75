"""Readers for the stored and landed tables, always with a fixed schema.

A table is a Parquet file or folder. The positions table may be a folder
partitioned by ``created_date``; readers then expose the partition column only
when asked, so report code can prune by day while outputs keep the seven
stored columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankscope import schemas
from rankscope.sources.versions import current_location

PARTITION_COLUMN = "created_date"
RUN_COLUMN = "run_id"
# Prefix of the run partitions that the ingest owns and may replace.
COLLECTED = "collected-"
# Run partition that holds all runs of a day after the table was compacted; collected runs have one of their own.
MERGED = "merged"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Partition folders (such as a landing table's day folders) would add
    # columns to an explicit schema; keep exactly the schema's columns.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def has_day_folders(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder partitioned by ``created_date``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(st.getPath().getName().startswith(PARTITION_COLUMN + "=") for st in fs.listStatus(hpath))


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table in day and run folders, with both partition columns; None for a flat file."""
    path = current_location(spark, path)
    if not has_day_folders(spark, path):
        return None
    folders = [T.StructField(PARTITION_COLUMN, T.DateType(), True), T.StructField(RUN_COLUMN, T.StringType(), True)]
    stored = _read(spark, path, T.StructType(schemas.POSITIONS.fields + folders))
    # A collected run without a stamp is the placeholder of a run that lost its rows.
    return stored.where(~F.coalesce(F.col(RUN_COLUMN).startswith(COLLECTED), F.lit(False)) | F.col("created_at").isNotNull())


def read_positions(spark: SparkSession, path: str, with_partition: bool = False) -> DataFrame:
    """The stored impressions table with its fixed seven-column schema.

    ``with_partition=True`` also exposes ``created_date`` when the table is
    partitioned by day, so date predicates prune folders as well as row
    groups; a flat file has no such column and is filtered on ``created_at``.
    A table that was rewritten is read in its current version.
    """
    stored = read_stored(spark, path)
    if stored is not None:
        return stored.drop(RUN_COLUMN) if with_partition else stored.select(*schemas.POSITION_COLUMNS)
    return _read(spark, path, schemas.POSITIONS).select(*schemas.POSITION_COLUMNS)


def read_raw_pages(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.RAW_PAGES)


def read_geo_responses(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.GEO_RESPONSES)


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.GAZETTEER)


def read_tracked_cities(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TRACKED_CITIES)


def read_search_queries(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.SEARCH_QUERIES)


def read_tracked_brands(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schemas.TRACKED_BRANDS)


class TableFolder:
    """The tables of one deployment, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def positions(self, with_partition: bool = False) -> DataFrame:
        return read_positions(self.spark, self.path("positions"), with_partition)

    def raw_pages(self) -> DataFrame:
        return read_raw_pages(self.spark, self.path("raw_pages"))

    def geo_responses(self) -> DataFrame:
        return read_geo_responses(self.spark, self.path("geo_responses"))

    def gazetteer(self) -> DataFrame:
        return read_gazetteer(self.spark, self.path("gazetteer"))

    def tracked_cities(self) -> DataFrame:
        return read_tracked_cities(self.spark, self.path("tracked_cities"))

    def search_queries(self) -> DataFrame:
        return read_search_queries(self.spark, self.path("search_queries"))

    def dashboard_views(self) -> DataFrame:
        return _read(self.spark, self.path("dashboard_views"), schemas.DASHBOARD_VIEWS)

    def tracked_brands(self) -> DataFrame:
        return read_tracked_brands(self.spark, self.path("tracked_brands"))
