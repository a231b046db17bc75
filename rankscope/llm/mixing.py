"""Choose documents so that sources meet target weights within a token budget.

Documents lie in a tree of levels, such as domain, language and source. The
token budget flows from the root down by the weights of each node's children.
A leaf can use its documents a limited number of times. What it cannot supply
goes to its siblings first, by their weights, and to the parent's siblings
only when all of them are exhausted.

Each leaf then reads its documents in seeded epochs, every epoch in an order of
its own. The last epoch is cut where the leaf's budget is met. That cut is one
number per leaf, found from token sums of narrow bands of the order and a
running sum within a single band, so no leaf is ever sorted as a whole. All of
this reads a staged table of a few numbers per document; texts are read to
measure them and to return them, and are never shuffled while the leaves'
plan is small enough to be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.columns import others, packed
from rankscope.sources.staging import stage_table

BANDS = 4_096
BROADCAST_LEAVES = 10_000
ORDER_BITS = 40


@dataclass
class Node:
    """A node of the tree: tokens it can supply, its weight among its siblings, and its children by name."""

    supply: float = 0.0
    weight: float = 1.0
    children: dict = field(default_factory=dict)


def share_out(amount: float, nodes: Mapping[object, Node]) -> dict[object, float]:
    """Split ``amount`` among siblings by weight; what one cannot supply goes to those that still can."""
    given = dict.fromkeys(nodes, 0.0)
    open_ = {name for name, node in nodes.items() if node.weight > 0 and node.supply > 0}
    left = min(amount, sum(nodes[name].supply for name in open_))
    while open_ and left > 1e-9:
        total = sum(nodes[name].weight for name in open_)
        full = {n for n in open_ if nodes[n].supply - given[n] <= left * nodes[n].weight / total}
        if not full:
            for name in open_:
                given[name] += left * nodes[name].weight / total
            break
        for name in full:
            left -= nodes[name].supply - given[name]
            given[name] = nodes[name].supply
        open_ -= full
    return given


def leaf_budgets(amount: float, node: Node, path: tuple = ()) -> dict[tuple, float]:
    """Budget of each leaf under ``node``, by its path of names."""
    if not node.children:
        return {path: min(amount, node.supply)}
    budgets: dict[tuple, float] = {}
    for name, given in share_out(amount, node.children).items():
        budgets |= leaf_budgets(given, node.children[name], (*path, name))
    return budgets


def build_tree(tokens: Mapping[tuple, int], weights: Mapping[tuple, float], epochs: int) -> Node:
    """The tree over leaves with token counts. A path without a weight weighs 1; a weight of 0 leaves it out."""
    root = Node()
    for path, count in tokens.items():
        node = root
        for depth in range(1, len(path) + 1):
            node = node.children.setdefault(path[depth - 1], Node(weight=float(weights.get(path[:depth], 1.0))))
        node.supply = float(count) * epochs

    def add_up(node: Node) -> float:
        if node.children:
            node.supply = sum(add_up(child) for child in node.children.values())
        return node.supply if node.weight > 0 else 0.0

    add_up(root)
    return root


def word_count(text: Column) -> Column:
    """Words of a text, counted as the places where a word ends."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S(?=\s|$)")), F.lit(0))


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    budget: int | None = None,
    epochs: int = 2,
    seed: int = 7,
    tokens: Column | None = None,
    text_column: str = "text",
) -> DataFrame:
    """The chosen rows of ``docs`` with ``epoch`` (from 0): a row chosen in two epochs stands there twice.

    ``levels`` names the tree's levels from the root down, each with the
    column that gives a document's node. ``weights`` maps paths of node names
    to weights among siblings; equal ones need not be listed. ``budget`` is in
    ``tokens``, words unless given, and defaults to all tokens there are.

    The document that reaches a leaf's budget is still taken. A null level is
    a node of its own, named None. Documents without tokens come along in the
    first epoch if their leaf has any budget. Rows equal in all columns share their place
    in the order and are chosen together. An input column named ``epoch`` is replaced.
    """
    spark = docs.sparkSession
    names = [f"level{i}" for i in range(len(levels))]
    kept = others(docs, "epoch")
    size = tokens if tokens is not None else word_count(F.col(f"`{text_column}`"))
    place = [c.cast("string").alias(n) for n, c in zip(names, levels.values())]
    place.append(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in kept]).alias("print"))
    placed = docs.select(packed(kept).alias("row"), *place)
    sizes = stage_table(docs.select(*place, size.cast("long").alias("size")), "document-sizes")

    def order(epoch: Column) -> Column:
        return F.pmod(F.xxhash64("print", epoch), F.lit(1 << ORDER_BITS))

    def planned(rows: DataFrame, plan: DataFrame, leaves: int) -> DataFrame:
        same = [F.col(f"plan.{n}").eqNullSafe(F.col(f"docs.{n}")) for n in names]
        return rows.alias("docs").join((F.broadcast(plan) if leaves <= BROADCAST_LEAVES else plan).alias("plan"), same)

    totals = sizes.groupBy(*names).agg(F.sum("size").alias("tokens")).collect()
    counted = {tuple(row[n] for n in names): row["tokens"] or 0 for row in totals}
    shares = leaf_budgets(float(sum(counted.values()) if budget is None else budget), build_tree(counted, weights, epochs))
    schema = ", ".join(f"{n} string" for n in names) + ", whole int, rest double"
    plan = [(*path, *map(float, divmod(shares.get(path, 0.0), count))) for path, count in counted.items() if count]
    plan = spark.createDataFrame([(*p[:-2], int(p[-2]), p[-1]) for p in plan], schema)

    # Token sums of narrow bands of the last epoch's order, then a running sum within the band where the budget ends.
    drawn = planned(sizes, plan, len(totals)).where("rest > 0").select(
        *[F.col(f"docs.{n}").alias(n) for n in names], "rest", "size", order(F.col("whole")).alias("at")
    )
    drawn = drawn.withColumn("band", F.shiftright("at", ORDER_BITS - BANDS.bit_length() + 1))
    ahead = Window.partitionBy(*names).orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (
        drawn.groupBy(*names, "rest", "band")
        .agg(F.sum("size").alias("sum"))
        .withColumn("before", F.coalesce(F.sum("sum").over(ahead), F.lit(0)))
        .where("before < rest and before + sum >= rest")
    )
    matching = [F.col(f"drawn.{c}").eqNullSafe(F.col(f"bands.{c}")) for c in [*names, "band"]]
    within = Window.partitionBy(*names).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    ends = (
        drawn.groupBy(*names, "band", "at").agg(F.sum("size").alias("size")).alias("drawn")
        .join(bands.alias("bands"), matching)
        .select(*[F.col(f"drawn.{n}").alias(n) for n in names], "at", "size", "before", "rest")
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .where("before < rest")
        .groupBy(*names)
        .agg(F.max("at").alias("last"))
        .collect()
    )
    cuts = {tuple(row[n] for n in names): row["last"] for row in ends}
    rows = [(*[row[n] for n in names], row["whole"], cuts.get(tuple(row[n] for n in names), -1)) for row in plan.collect()]
    cut = spark.createDataFrame(rows, schema.replace("rest double", "last long"))
    partly = F.when(order(F.col("whole")) <= F.col("last"), F.col("whole") + 1).otherwise(F.col("whole"))
    return (
        planned(placed, cut, len(rows))
        .withColumn("epochs", partly)
        .where("epochs > 0")
        .select(*[F.col("row").getField(c).alias(c) for c in kept], F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"))
    )
