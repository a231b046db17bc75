"""Intermediate tables written under the shared checkpoint folder.

A DataFrame that several later steps read (the decoded pages, a collected
batch) is written once as Parquet and read back. This computes it in one job:
an eager ``checkpoint()`` runs its input once to count it and again to write
the files. It also cuts the lineage, so a lost executor never reruns the
decode. Each staged table gets a fresh folder; the files stay with the
checkpoint folder's other contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankscope.session import work_dir


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
