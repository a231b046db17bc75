"""Link near-duplicate embeddings with an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has a codebook
of its own, and the two codebooks form a grid of cells. A vector is filed in
the cells nearest to it, in the order in which a multi-sequence traversal of
the two lists of centres reaches them. How many cells it takes is measured:
enough for pairs exactly at the threshold to meet with the target recall.
Vectors that meet in a cell are compared by their true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.linking import compare_groups, link_classes
from rankscope.llm.sampling import bounded_sample
from rankscope.llm.vectors import common_length, k_means, matrix, nearest, usable
from rankscope.sources.staging import stage_table

THRESHOLD = 0.95
TARGET_RECALL = 0.99
SAMPLE = 8_192
# The grid has about one cell for this many vectors, and at most MOST_CENTRES centres per half.
VECTORS_PER_CELL = 8
MOST_CENTRES = 1_024
MOST_CELLS = 64


def traversal(first: np.ndarray, second: np.ndarray, cells: int) -> np.ndarray:
    """The ``cells`` nearest grid cells of each row, nearest first, from its distances to both codebooks.

    The cell of the i-th and j-th nearest centres has i x j cells before it or
    beside it that are at least as near, so only cells with i x j up to
    ``cells`` can be among the nearest.
    """
    width = second.shape[1]
    one, two = np.argsort(first, axis=1, kind="stable")[:, :cells], np.argsort(second, axis=1, kind="stable")[:, :cells]
    steps = [(i, j) for i in range(one.shape[1]) for j in range(two.shape[1]) if (i + 1) * (j + 1) <= cells]
    i, j = np.array(steps).T
    rows = np.arange(len(first))[:, None]
    total = first[rows, one[:, i]] + second[rows, two[:, j]]
    order = np.argsort(total, axis=1, kind="stable")[:, :cells]
    return one[rows, i[order]].astype(np.int64) * width + two[rows, j[order]]


def cells_of(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], cells: int) -> np.ndarray:
    """The grid cells in which unit vectors are filed."""
    half = books[0].shape[1]
    return traversal(nearest(points[:, :half], books[0]), nearest(points[:, half:], books[1]), cells)


def cells_needed(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], threshold: float, recall: float, seed: int = 7) -> int:
    """How many cells per vector let pairs with a cosine of ``threshold`` share one, with probability ``recall``.

    The pairs are the sample's vectors and copies of them turned in a random direction.
    """
    aside = np.random.default_rng(seed).normal(size=points.shape)
    aside -= (aside * points).sum(1, keepdims=True) * points
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = threshold * points + np.sqrt(1 - threshold**2) * aside
    most = min(MOST_CELLS, len(books[0]) * len(books[1]))
    mine, theirs = cells_of(points, books, most), cells_of(turned, books, most)
    # The first count at which the two lists have a cell in common.
    same = mine[:, :, None] == theirs[:, None, :]
    ranks = np.maximum(np.arange(mine.shape[1])[:, None], np.arange(theirs.shape[1])[None, :]) + 1
    met = np.sort(np.where(same, ranks, most + 1).min(axis=(1, 2)))
    return int(min(most, met[min(len(met) - 1, int(np.ceil(recall * len(met))) - 1)]))


def cosine_at_least(payload: pd.Series, threshold: float) -> np.ndarray:
    """Which vectors have a cosine of at least ``threshold``, in double precision."""
    rows = np.stack([np.frombuffer(p, np.float64) for p in payload])
    return rows @ rows.T >= threshold


def link_embeddings(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """(id, ``n_links``, ``component_id``, ``kept``) for each row with an id.

    ``n_links``: other rows whose cosine is at least ``threshold``.
    ``component_id``: the smallest id that links lead to, the row's own included.
    ``kept``: whether that is the row's own id.

    Equal vectors are one class from the start and are never paired. Vectors
    that are null, empty, zero, hold null or non-finite components, or differ
    in length from most others link with nothing. Rows equal in id and vector
    stay separate rows and are linked with each other; rows with a null id
    link as any other and have a null id in the result.
    """
    id_, vector = F.col(f"`{id_column}`"), F.col(f"`{vector_column}`").cast("array<double>")

    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        found = matrix(vectors)
        largest = np.abs(found).max(axis=1, keepdims=True) if len(found) else found
        found = found / largest
        return pd.Series([row.tobytes() for row in found / np.linalg.norm(found, axis=1, keepdims=True)], dtype=object)

    source = rows.select(id_.alias("id"), vector.alias("vector"))
    length = common_length(source.where(usable(F.col("vector"))), "vector")
    comparable = usable(F.col("vector")) & (F.size("vector") == length)
    good = source.where(comparable)

    @F.pandas_udf("binary")
    def digest(units: pd.Series) -> pd.Series:
        return pd.Series([xxhash.xxh3_128_digest(u) for u in units], dtype=object)

    marked = stage_table(good.select("id", unit("vector").alias("unit")).withColumn("mark", digest("unit")), "unit-vectors")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark"))
    classes = (
        marked.groupBy("mark")
        .agg(F.count("*").alias("copies"), first.alias("first"), F.any_value("unit").alias("unit"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = stage_table(classes, "vector-classes")

    sample = bounded_sample(classes.select("mark", "unit"), SAMPLE, ["mark"]).toPandas().unit
    if len(sample):
        points = np.stack([np.frombuffer(u, np.float64) for u in sample])
        half = points.shape[1] // 2
        centres = int(np.clip((classes.count() / VECTORS_PER_CELL) ** 0.5, 1, MOST_CENTRES))
        books = (k_means(points[:, :half], centres), k_means(points[:, half:], centres))
        cells = cells_needed(points[:1_000], books, threshold, recall)
        shared = rows.sparkSession.sparkContext.broadcast((books, cells))
    else:
        shared = None

    @F.pandas_udf("array<long>")
    def filed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for units in batches:
            points = np.stack([np.frombuffer(u, np.float64) for u in units])
            parts = [cells_of(points[at : at + 1_000], *shared.value) for at in range(0, len(points), 1_000)]
            yield pd.Series(list(np.concatenate(parts)))

    met = classes.select(F.explode(filed("unit")).alias("group"), "node", F.lit(1).alias("weight"))
    units = classes.select("node", F.col("unit").alias("payload"))
    # Rounding may put a pair just under the threshold in one product and on it in another; the exact comparison decides.
    candidates = compare_groups(met, lambda payload: cosine_at_least(payload, threshold - 1e-9), units)

    def with_vectors(members: DataFrame) -> DataFrame:
        return members.join(units, "node")

    linked = link_classes(classes.drop("unit"), candidates, with_vectors, lambda payload: cosine_at_least(payload, threshold))
    found = marked.select("id", "mark").join(linked, "mark").select("id", "n_links", F.col("group_first.id").alias("component_id"))
    alone = source.where(F.col("vector").isNull() | ~comparable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.union(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
