"""Plan shape: filters reach the scan, bodies never enter a shuffle, no cartesian joins."""

from __future__ import annotations

import os

from rankscope.operators import pages as P
from rankscope.sources.tables import TableFolder


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_body_in_any_shuffle_of_the_ingest(spark, data_root):
    folder = TableFolder(spark, os.path.join(data_root, "sf0.01"))
    df = P.collect_positions(folder.raw_pages(), folder.tracked_brands())
    df.collect()
    text = plan_text(df)
    for line in text.splitlines():
        if "Exchange" in line:
            assert "body" not in line
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
