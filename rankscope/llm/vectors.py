"""Embedding columns as numpy matrices, and k-means on a sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of doubles from a column of equally long arrays."""
    return np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 0))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_length(rows: DataFrame, column: str) -> int:
    """The most common length of the vectors in ``rows``, 0 if there are none."""
    lengths = rows.groupBy(F.size(column).alias("length")).agg(F.count("*").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    return common["length"] if common else 0


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each centre."""
    return (points**2).sum(1)[:, None] + (centres**2).sum(1)[None, :] - 2 * points @ centres.T


def k_means(points: np.ndarray, count: int, seed: int = 7, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``count`` clusters."""
    count = min(count, len(points))
    centres = points[np.random.default_rng(seed).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        owner = nearest(points, centres).argmin(axis=1)
        sizes = np.bincount(owner, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres
