"""Live hourly trend: impressions and rounded mean price per hour as rows arrive.

A stateful streaming aggregate keeps, per hour, the row count and the price
sum and count. There is no watermark: a late row for an old hour is counted
as a full recompute would count it, and the state grows by one row per hour
of history. Each micro-batch emits the hours it changed (update mode); they
are written as generation ``batch_id`` with dynamic overwrite, so a replayed
batch replaces its own output. The current table is, per hour, the row of
the latest generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rankscope import schemas
from rankscope.functions import hour_bucket, round_to_int

BATCH_COLUMN = "batch_id"

_UPDATES = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType(), True),
        T.StructField("impressions", T.LongType(), True),
        T.StructField("price_sum", T.LongType(), True),
        T.StructField("price_count", T.LongType(), True),
        T.StructField(BATCH_COLUMN, T.LongType(), True),
    ]
)


def hourly_state(rows: DataFrame) -> DataFrame:
    """The running per-hour aggregate of a positions stream."""
    return rows.groupBy(hour_bucket("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("price").cast("long").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


class WriteHourUpdates:
    """The ``foreachBatch`` body: store this batch's changed hours as one generation."""

    def __init__(self, output: str):
        self.output = output

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        (
            updates.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.output)
        )


def start_hourly_trend(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the live hourly trend over positions files landing in ``landing``."""
    reader = spark.readStream.schema(schemas.POSITIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        hourly_state(reader.parquet(landing))
        .writeStream.outputMode("update")
        .foreachBatch(WriteHourUpdates(output))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_trend(spark: SparkSession, output: str) -> DataFrame:
    """The current trend: per hour, the latest generation's impressions and rounded mean price."""
    updates = spark.read.schema(_UPDATES).parquet(output)
    latest = updates.groupBy("hour").agg(
        F.max_by(F.struct("impressions", "price_sum", "price_count"), BATCH_COLUMN).alias("s")
    )
    return latest.select(
        "hour",
        F.col("s.impressions").alias("impressions"),
        round_to_int(F.try_divide(F.col("s.price_sum").cast("double"), F.col("s.price_count"))).alias("avg_price"),
    )
