"""Streaming ingest and live hourly trend: late files, restarts and replays."""

from __future__ import annotations

import datetime as dt

from helpers import one_column, raw_pages, rows
from rankscope.operators import pages as P
from rankscope.streaming import ingest_stream
from rankscope.streaming.ingest_stream import RunRecompute, compact_generations, read_incremental, start_incremental_ingest

R1 = dt.datetime(2025, 10, 17, 22, 0, 2)
R2 = dt.datetime(2025, 10, 17, 23, 0, 1)

# Made-up landed pages; the second page of run R1 lands late.
EARLY = [
    {"created_at": R1, "city": "X", "query": "q", "page": 1, "status": 200, "body": {"products": [{"name": "a", "brand": "A"}, {"name": "z", "brand": "Z"}]}},
    {"created_at": R2, "city": "X", "query": "q", "page": 1, "status": 200, "body": {"products": [{"name": "c", "brand": "A"}]}},
]
LATE_GOOD = [{"created_at": R1, "city": "X", "query": "q", "page": 2, "status": 200, "body": {"products": [{"name": "b", "brand": "A"}]}}]
LATE_BAD = [{"created_at": R2, "city": "X", "query": "q", "page": 2, "status": None, "body": None}]


def land(spark, pages, path):
    raw_pages(spark, pages).coalesce(1).write.mode("append").parquet(path)


def stream_once(spark, root, brands):
    q = start_incremental_ingest(spark, f"{root}/landing", brands, f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()


def test_late_pages_restart_and_replay(spark, scratch):
    brands = one_column(spark, "brand", ["A"])
    land(spark, EARLY, f"{scratch}/landing")
    stream_once(spark, scratch, brands)
    assert rows(read_incremental(spark, f"{scratch}/out")) == [
        ("a", "A", 1, -1, R1, "q", "X"),
        ("c", "A", 1, -1, R2, "q", "X"),
    ]
    # The query stops; late pages land; it resumes from its checkpoint.
    land(spark, LATE_GOOD + LATE_BAD, f"{scratch}/landing")
    stream_once(spark, scratch, brands)
    final = rows(read_incremental(spark, f"{scratch}/out"))
    assert final == [("a", "A", 1, -1, R1, "q", "X"), ("b", "A", 3, -1, R1, "q", "X")]
    assert final == rows(P.collect_positions(raw_pages(spark, EARLY + LATE_GOOD + LATE_BAD), brands))

    # Replaying a micro-batch (at-least-once delivery) writes nothing twice.
    replay = RunRecompute(f"{scratch}/out", brands)
    replay(raw_pages(spark, LATE_GOOD + LATE_BAD), 1)
    assert rows(read_incremental(spark, f"{scratch}/out")) == final


def test_the_stream_goes_on_after_its_generations_are_merged(spark, scratch, monkeypatch):
    brands = one_column(spark, "brand", ["A"])
    land(spark, EARLY, f"{scratch}/landing")
    stream_once(spark, scratch, brands)
    before = rows(read_incremental(spark, f"{scratch}/out"))
    with monkeypatch.context() as patched:
        patched.setattr(ingest_stream, "switch", lambda *_: None)
        compact_generations(spark, f"{scratch}/out")
    assert rows(read_incremental(spark, f"{scratch}/out")) == before
    compact_generations(spark, f"{scratch}/out")
    assert rows(read_incremental(spark, f"{scratch}/out")) == before
    # The last micro-batch is replayed, as after a stop before its offsets were saved, and late pages follow.
    RunRecompute(f"{scratch}/out", brands)(raw_pages(spark, EARLY), 0)
    assert rows(read_incremental(spark, f"{scratch}/out")) == before
    land(spark, LATE_GOOD + LATE_BAD, f"{scratch}/landing")
    stream_once(spark, scratch, brands)
    compact_generations(spark, f"{scratch}/out")
    assert rows(read_incremental(spark, f"{scratch}/out")) == [("a", "A", 1, -1, R1, "q", "X"), ("b", "A", 3, -1, R1, "q", "X")]


def test_pages_landed_before_are_not_shuffled_to_find_their_runs(spark, scratch, monkeypatch):
    plans = []

    def collect(landed, *rest):
        plans.append(landed._jdf.queryExecution().sparkPlan().toString())
        return P.collect_positions(landed, *rest)

    monkeypatch.setattr(ingest_stream, "collect_positions", collect)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = raw_pages(spark, [{"city": "X", "query": "q", "page": 1, "status": 200, "body": {"products": []}}])
        RunRecompute(scratch, one_column(spark, "brand", ["B"]))(pages, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
