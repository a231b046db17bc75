"""Streaming ingest: landed pages arrive as files and become stored impressions.

Ranking needs whole listings and run validation needs whole runs, but the
pages of one run may land hours apart. Each micro-batch therefore:

1. lands its pages into a staging table partitioned by ``run_id`` and
   ``batch_id`` (dynamic overwrite, so a replayed micro-batch rewrites the
   same folders instead of adding copies);
2. recomputes ``collect_positions`` for exactly the runs it touched, from
   every page of those runs landed so far (partition pruning on ``run_id``);
3. writes those rows as generation ``batch_id`` of the output and records
   which runs that generation covers.

The current output is, per run, the rows of its latest generation. A run
whose late page makes it malformed gets a generation without rows, which
replaces the rows written earlier. Progress (offsets) lives in the query's
checkpoint, so a stopped query resumes where it stopped.

``compact_generations`` now and then merges the latest generations into one
that precedes all micro-batches, and leaves the superseded ones behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rankscope import schemas
from rankscope.operators.pages import MAX_PAGE, collect_positions
from rankscope.sources.positions_store import run_key
from rankscope.sources.tables import RUN_COLUMN
from rankscope.sources.versions import current_location, file_names, new_version, switch

BATCH_COLUMN = "batch_id"
# The generation that compaction makes; any micro-batch is later, also one that is replayed.
COMPACTED = -1

_STAGED = T.StructType(
    schemas.RAW_PAGES.fields
    + [T.StructField(RUN_COLUMN, T.StringType(), True), T.StructField(BATCH_COLUMN, T.LongType(), True)]
)
_ROWS = T.StructType(
    schemas.POSITIONS.fields
    + [T.StructField(RUN_COLUMN, T.StringType(), True), T.StructField(BATCH_COLUMN, T.LongType(), True)]
)
_RUNS = T.StructType([T.StructField(RUN_COLUMN, T.StringType(), True), T.StructField(BATCH_COLUMN, T.LongType(), True)])


def _paths(spark: SparkSession, output: str) -> dict[str, str]:
    current = current_location(spark, output)
    return {"staging": f"{output}/staging", "rows": f"{current}/rows", "runs": f"{current}/runs"}


def _overwrite_batch(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


class RunRecompute:
    """The ``foreachBatch`` body of the streaming ingest."""

    def __init__(self, output: str, tracked_brands: DataFrame, max_page: int = MAX_PAGE):
        self.output = output
        self.tracked_brands = tracked_brands
        self.max_page = max_page

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = _paths(spark, self.output)
        staged = batch.select(*schemas.RAW_PAGE_COLUMNS).withColumns(
            {RUN_COLUMN: run_key(F.col("created_at")), BATCH_COLUMN: F.lit(batch_id).cast("long")}
        )
        _overwrite_batch(staged, paths["staging"], RUN_COLUMN, BATCH_COLUMN)

        pages = spark.read.schema(_STAGED).parquet(paths["staging"])
        touched = pages.where(F.col(BATCH_COLUMN) == batch_id).select(RUN_COLUMN, BATCH_COLUMN).distinct()
        # One row per run that got pages: small enough to send to all tasks, while the pages stay where they are read.
        landed = pages.join(F.broadcast(touched), RUN_COLUMN, "left_semi").select(*schemas.RAW_PAGE_COLUMNS)
        rows = collect_positions(landed, self.tracked_brands, self.max_page).withColumns(
            {RUN_COLUMN: run_key(F.col("created_at")), BATCH_COLUMN: F.lit(batch_id).cast("long")}
        )
        _overwrite_batch(rows, paths["rows"], BATCH_COLUMN)
        _overwrite_batch(touched, paths["runs"], BATCH_COLUMN)


def start_incremental_ingest(
    spark: SparkSession,
    landing: str,
    tracked_brands: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_page: int = MAX_PAGE,
) -> StreamingQuery:
    """Start the streaming ingest over the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(schemas.RAW_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(RunRecompute(output, tracked_brands, max_page)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_generations(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The runs with their latest generation, and the rows of these."""
    latest = spark.read.schema(_RUNS).parquet(paths["runs"]).groupBy(RUN_COLUMN).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    rows = spark.read.schema(_ROWS).parquet(paths["rows"])
    return latest, rows.join(latest, [RUN_COLUMN, BATCH_COLUMN], "left_semi")


def read_incremental(spark: SparkSession, output: str) -> DataFrame:
    """The current stored impressions: per run, the rows of its latest generation."""
    return _latest_generations(spark, _paths(spark, output))[1].select(*schemas.POSITION_COLUMNS)


def compact_generations(spark: SparkSession, output: str) -> None:
    """Merge the latest generations of all runs into one, so that reading doesn't slow down with every micro-batch.

    Run it while the stream is stopped, which then goes on as before. The merged
    generation takes effect in one step; a job that stops before changes nothing.
    """
    before = current_location(spark, output)
    files = file_names(spark, f"{before}/rows")
    version = new_version(spark, output)
    runs, rows = _latest_generations(spark, _paths(spark, output))
    for name, table in (("runs", runs), ("rows", rows.repartitionByRange(RUN_COLUMN, "city", "query"))):
        table.withColumn(BATCH_COLUMN, F.lit(COMPACTED).cast("long")).write.partitionBy(BATCH_COLUMN).parquet(f"{version}/{name}")
    switch(spark, output, version, before, files, "/rows")
