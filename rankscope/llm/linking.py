"""Find which items are linked, given groups in which linked items meet.

An index (hash prefixes, grid cells) puts items that may be alike into common
groups. ``compare_groups`` compares the members of each group and returns only
a few rows per member: how much it is linked with, and one item that it hangs
together with. It never returns the pairs. ``connected_components`` joins these hints up.

A group of any size is compared: it is dealt into blocks, and each pair of
blocks is a task of its own, so memory has a bound and a large group spreads
over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.sources.staging import stage_table

BLOCK_ROWS = 256


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, handed on so that no key is cut between two frames."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        first = int(np.argmax(batch[key].to_numpy() == last))
        if first or (waiting and waiting[-1][key].iloc[-1] != last):
            yield pd.concat([*waiting, batch.iloc[:first]], ignore_index=True)
            waiting = []
        waiting.append(batch.iloc[first:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest row number that links lead to."""
    size = len(linked)
    reach = np.arange(size)
    while True:
        nearer = np.minimum(reach, np.where(linked, reach, size).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == reach).all():
            return reach
        reach = nearer


def compare_groups(
    rows: DataFrame, alike: Callable[[pd.Series], np.ndarray], payloads: DataFrame | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(node, root, links) for the members of each group that are linked with another member.

    ``rows`` has ``group``, ``node`` (a long, once per group), ``weight`` and
    ``payload``. Payloads that stand apart in ``payloads`` (``node``, ``payload``)
    are only moved for members of groups that have two or more; use this when
    most rows are alone in their group. ``alike`` takes payloads and returns the matrix of who is
    linked with whom. ``links`` is the weight of the linked members found in
    one task, so a node's rows add up to all it is linked with in the group.
    """
    # Staged, because adaptive execution splits a join's large partitions only if no side comes straight from an aggregation.
    sizes = stage_table(rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "group-sizes")
    members = rows.join(sizes, "group")
    if payloads is not None:
        members = members.join(payloads, "node")
    placed = (
        members.withColumn("blocks", F.ceil(F.col("members") / block_rows).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
            (F.col("block") == F.col("other")).alias("own"),
            "block",
            "node",
            "weight",
            "payload",
        )
        .repartition("task")
        .sortWithinPartitions("task")
    )

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "task"):
            task, node, weight = (frame[c].to_numpy() for c in ("task", "node", "weight"))
            own, block, payload = frame.own.to_numpy(), frame.block.to_numpy(), frame.payload
            edges = np.flatnonzero(np.r_[True, task[1:] != task[:-1], True])
            found = [(np.zeros(0, np.int64),) * 3]
            for start, stop in zip(edges[:-1], edges[1:]):
                if stop - start < 2:
                    continue
                part = slice(start, stop)
                linked = alike(payload.iloc[part])
                if own[start]:
                    np.fill_diagonal(linked, False)
                else:
                    linked &= block[part, None] != block[None, part]
                hit = np.flatnonzero(linked.any(axis=1))
                if len(hit):
                    nodes = node[part]
                    found.append((nodes[hit], nodes[smallest_reachable(linked)[hit]], (linked[hit] @ weight[part])))
            yield pd.DataFrame({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("node", "root", "links"))})

    return placed.mapInPandas(compared, "node long, root long, links long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node in ``edges`` (``node``, ``root``): the smallest node that edges lead to.

    Each round hangs the larger neighbours of every node under its smallest
    one, then does the same among the smaller neighbours, until nothing
    changes. The rounds grow with the logarithm of the longest path. Each is
    written to the shared checkpoint folder, so a lost executor repeats one round at most.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    pairs = stage_table(hang(edges.select(F.col("node").alias("a"), F.col("root").alias("b"))), "links")
    seen = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a")
        pairs = stage_table(hang(smaller.select("a", F.col("least").alias("b")).union(smaller.select("b", "least"))), "links")
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def link_classes(
    classes: DataFrame,
    candidates: DataFrame,
    payloads: Callable[[DataFrame], DataFrame],
    alike: Callable[[pd.Series], np.ndarray],
) -> DataFrame:
    """``classes`` with ``n_links`` and ``group_first``, from hints of which classes may be alike.

    ``classes`` has ``node``, ``copies`` (equal items in the class) and
    ``first``, by which classes are ordered. ``candidates`` has ``node`` and
    ``root``. Classes that candidates connect are compared with each other
    exactly; ``payloads`` adds what is compared. ``n_links`` is the number of
    other items that an item of the class is linked with, its copies included,
    and ``group_first`` the smallest ``first`` that links lead to.
    """
    maybe = connected_components(candidates)
    members = maybe.join(classes, "node").select(F.col("component").alias("group"), "node", F.col("copies").alias("weight"), "first")
    exact = stage_table(compare_groups(payloads(members), alike), "exact-links")
    counts = exact.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(exact)
    firsts = groups.join(classes, "node").groupBy("component").agg(F.min("first").alias("group_first"))
    found = groups.join(firsts, "component").select("node", "group_first").join(counts, "node")
    return classes.join(found, "node", "left").select(
        *classes.columns,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group_first", "first").alias("group_first"),
    )
