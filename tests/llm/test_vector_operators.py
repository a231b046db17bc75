"""Embedding operators against brute force, with vectors that take no part."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankscope.llm.embedding_dedup import link_embeddings
from rankscope.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node int"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors():
    chance = np.random.default_rng(6)
    points = chance.normal(size=(500, 16))
    points[100:130] = points[7] + chance.normal(size=(30, 16)) * 0.1
    points[130:150] = points[8]
    return points.astype(np.float32)


def table(spark, vectors):
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1_000 + i, v, None, 1) for i, v in enumerate(ODD)], SCHEMA)


def test_links_match_brute_force(spark, vectors):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    found = {r["vec_id"]: tuple(r)[1:] for r in link_embeddings(table(spark, vectors)).collect()}
    for i in range(len(vectors)):
        first = int(np.flatnonzero(reach[i])[0])
        assert found[i] == (linked[i].sum() - 1, first, first == i)
    assert all(found[1_000 + i] == (0, 1_000 + i, True) for i in range(len(ODD)))


def test_nearest_vectors_reach_the_recall(spark, vectors):
    found = nearest_vectors(table(spark, vectors), F.col("vec_id") % 10 == 0).collect()
    hits = 0
    for query in range(0, 500, 10):
        away = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        away[query] = np.inf
        best = np.lexsort((np.arange(500), away))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _, _ in mine] == list(range(1, 11))
        assert all(score == pytest.approx(away[i]) for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(best.tolist()))
    assert hits >= 0.9 * 500


def test_few_rows_and_none(spark, vectors):
    assert link_embeddings(table(spark, vectors[:0])).count() == len(ODD)
    assert nearest_vectors(table(spark, vectors[:1]), F.lit(True)).count() == 0
    assert nearest_vectors(table(spark, vectors[:3]), F.lit(True)).count() == 6


def test_routing_through_many_partitions_reaches_the_recall(spark):
    chance = np.random.default_rng(8)
    centres = chance.normal(size=(60, 12)) * 2
    points = (centres[chance.integers(0, 60, 20_000)] + chance.normal(size=(20_000, 12))).astype(np.float32)
    stored = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(points)), "embedding": list(points)}), "vec_id long, embedding array<float>")
    found = nearest_vectors(stored, F.col("vec_id") % 100 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    exact = points.astype(float)
    hits = 0
    for query in range(0, len(points), 100):
        away = ((exact - exact[query]) ** 2).sum(1)
        away[query] = np.inf
        hits += len(found[query] & set(np.argsort(away, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * 200
