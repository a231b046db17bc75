"""Find nearest vectors with learned partitions.

A sample's neighbour graph is cut into partitions of equal size, so that most
vectors lie with their neighbours. A small classifier learns to tell a vector's
partition from its components. It files every vector in its most probable
partition and sends a query to as many of the most probable ones as it takes
to find the target share of true neighbours, measured on the sample. What lies
there is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.linking import whole_groups
from rankscope.llm.sampling import bounded_sample
from rankscope.llm.vectors import common_length, k_means, matrix, nearest, usable
from rankscope.sources.staging import stage_table

SAMPLE = 8_192
PARTITION_VECTORS = 2_000
MOST_PARTITIONS = 256
TARGET_RECALL = 0.97
BLOCK_ROWS = 4_096


def neighbour_graph(points: np.ndarray, count: int) -> np.ndarray:
    """Row numbers of each point's ``count`` nearest other points."""
    found = []
    for at in range(0, len(points), 200):
        away = nearest(points[at : at + 200], points)
        away[np.arange(len(away)), np.arange(at, at + len(away))] = np.inf
        found.append(np.argpartition(away, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_partitions(points: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Partition of each point: few graph edges are cut, and no partition is much larger than the others.

    Points begin with the nearest of ``parts`` centres. Each round, points ask
    for the partition where most of their neighbours are; the ones that gain
    most come first, until a partition is full.
    """
    size, room = len(points), int(np.ceil(1.1 * len(points) / parts))
    wish = -nearest(points, k_means(points, parts))
    for at in range(rounds):
        choices = np.argsort(-wish, axis=1, kind="stable")
        part, left, open_ = np.full(size, -1), np.full(parts, room), np.arange(size)
        for rank in range(choices.shape[1]):
            wanted = choices[open_, rank]
            order = np.lexsort((-wish[open_, wanted], wanted))
            place = np.arange(len(open_)) - np.searchsorted(wanted[order], wanted[order])
            fits = place < left[wanted[order]]
            part[open_[order[fits]]] = wanted[order[fits]]
            left -= np.bincount(wanted[order[fits]], minlength=parts)
            open_ = np.sort(open_[order[~fits]])
            if not len(open_):
                break
        if at < rounds - 1:
            wish = np.full((size, parts), 0.0)
            np.add.at(wish, (np.repeat(np.arange(size), graph.shape[1]), part[graph].ravel()), 1.0)
            wish[np.arange(size), part] += 0.5
    return part


def classifier(points: np.ndarray, part: np.ndarray, parts: int, rounds: int = 200, seed: int = 7) -> np.ndarray:
    """Weights of a softmax regression from components (and one constant) to partitions."""
    inputs = np.c_[points, np.ones(len(points))]
    weights, speed, chance = np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts)), np.random.default_rng(seed)
    for at in range(rounds):
        batch = chance.choice(len(points), min(2_048, len(points)), replace=False)
        scores = inputs[batch] @ weights
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        likely[np.arange(len(batch)), part[batch]] -= 1
        speed = 0.9 * speed - (inputs[batch].T @ likely / len(batch) + 1e-5 * weights)
        weights = weights + 4.0 * (1 - at / rounds) * speed
    return weights


def route(points: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` most probable partitions of each point, most probable first."""
    return np.argsort(-(points @ weights[:-1] + weights[-1]), axis=1, kind="stable")[:, :count]


def probes_needed(points: np.ndarray, graph: np.ndarray, weights: np.ndarray, recall: float) -> int:
    """How many partitions a query must visit so that the share ``recall`` of its neighbours lies there."""
    routes = route(points, weights, weights.shape[1])
    home = routes[:, 0]
    visited = np.argsort(routes, axis=1)  # the rank at which each point's query reaches each partition
    ranks = np.sort(visited[np.arange(len(points))[:, None], home[graph]].ravel())
    return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1


def nearest_vectors(
    rows: DataFrame,
    is_query: Column,
    count: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """(query_id, rank, id, score): the ``count`` nearest rows found for each query row, by Euclidean distance.

    ``is_query`` marks the rows that are queries. Every row but the query's
    own, known by its id, is a candidate. Ties go to the smaller id. Rows with
    a null id, and vectors that are null, empty, zero, hold null or non-finite
    components, or differ in length from most others, take no part. Rows that
    repeat an id count once, with the smallest of its vectors.
    """
    spark = rows.sparkSession
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    source = rows.select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    good = source.where(F.col("id").isNotNull() & usable(F.col("vector")))
    good = good.where(F.size("vector") == common_length(good, "vector"))
    good = good.groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    total = good.count()
    empty = f"query_id long, rank int, {id_column} long, score double"
    if total < 2:
        return spark.createDataFrame([], empty)
    points = matrix(bounded_sample(good.select("id", "vector"), SAMPLE, ["id"]).toPandas().vector)
    middle, scale = points.mean(axis=0), max(float(points.std()), 1e-12)
    points = (points - middle) / scale
    parts = int(np.clip(total // PARTITION_VECTORS, 1, min(MOST_PARTITIONS, len(points) // 8 + 1)))
    graph = neighbour_graph(points, min(count, len(points) - 1))
    weights = classifier(points, balanced_partitions(points, graph, parts), parts)
    model = spark.sparkContext.broadcast((middle, scale, weights, probes_needed(points, graph, weights, recall)))

    @F.pandas_udf("array<int>")
    def routed(vectors: pd.Series) -> pd.Series:
        middle, scale, weights, probes = model.value
        return pd.Series(list(route((matrix(vectors) - middle) / scale, weights, probes).astype(np.int32)))

    filed = stage_table(good.withColumn("parts", routed("vector")), "filed-vectors")
    # Each partition is dealt into blocks, and the queries that visit it into blocks too: a task holds one of each.
    # A vector is copied only as often as its own partition has blocks of queries.
    blocks = F.ceil(F.count("*") / BLOCK_ROWS).cast("int")
    held = filed.groupBy(F.col("parts")[0].alias("part")).agg(blocks.alias("blocks"))
    visits = filed.where("query").select(F.explode("parts").alias("part")).groupBy("part").agg(blocks.alias("query_blocks"))
    sizes = F.broadcast(held.join(visits, "part"))  # one row per partition: MOST_PARTITIONS at most
    filed = filed.withColumn("deal", F.xxhash64("id"))
    targets = filed.withColumn("part", F.col("parts")[0]).join(sizes, "part").withColumn("block", F.pmod("deal", "blocks").cast("int"))
    targets = targets.withColumns({"asks": F.lit(False), "queries": F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))})
    asked = filed.where("query").withColumn("part", F.explode("parts")).join(sizes, "part")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.withColumns({"asks": F.lit(True), "queries": F.pmod("deal", "query_blocks").cast("int")})
    tasks = targets.unionByName(asked).select(F.xxhash64("part", "block", "queries").alias("task"), "id", "vector", "asks")

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "task"):
            for _, group in frame.groupby("task", sort=False):
                asks = group.asks.to_numpy()
                if asks.all() or not asks.any():
                    continue
                ids, vectors = group.id.to_numpy(), matrix(group.vector)
                query_ids, queries, ids, vectors = ids[asks], vectors[asks], ids[~asks], vectors[~asks]
                for at in range(0, len(queries), 256):
                    away = nearest(queries[at : at + 256], vectors)
                    away[query_ids[at : at + 256, None] == ids[None, :]] = np.inf
                    reach = min(count, len(ids)) - 1
                    # Near ties are all measured exactly before they are ranked.
                    limit = np.partition(away, reach, axis=1)[:, reach] * (1 + 1e-9) + 1e-9 * (vectors**2).sum(1).max()
                    query, target = np.nonzero((away <= limit[:, None]) & np.isfinite(away))
                    score = np.sqrt(((queries[at + query] - vectors[target]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[target], score, query))
                    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                    best = order[place < count]
                    yield pd.DataFrame({"query_id": query_ids[at + query[best]], "id": ids[target[best]], "score": score[best]})

    found = tasks.repartition("task").sortWithinPartitions("task").mapInPandas(ranked, "query_id long, id long, score double")
    place = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(place))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
