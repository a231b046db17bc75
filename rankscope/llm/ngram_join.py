"""Join texts whose five-word shingles overlap, by MinHash banding.

Each text gets a row of minimum hashes, dealt to several trees. Texts that
agree on a prefix of a tree's hashes meet. All prefixes have the same length,
the longest with which pairs at the threshold meet in at least one tree with
the target recall. Texts that meet and look alike by
their hashes are candidates; candidates are then compared by their true shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.columns import others, packed
from rankscope.llm.linking import compare_groups, link_classes
from rankscope.llm.sequences import slices
from rankscope.sources.staging import stage_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 12
DEPTH = 8
TARGET_RECALL = 0.99
FILTER_BITS = 1 << 24


def prefix_depth(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix with which pairs at ``threshold`` meet in some tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


@lru_cache(maxsize=1 << 17)
def _word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of each run of ``words`` words, lower-cased; a shorter text is one shingle."""
    hashes = np.fromiter(map(_word_hash, (text or "").lower().split()), np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    mixed = np.zeros(len(hashes) - width + 1, np.uint64)
    for at in range(width):
        mixed = (mixed ^ hashes[at : at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signatures(sets: list[np.ndarray], size: int = TREES * DEPTH, seed: int = 7) -> np.ndarray:
    """Minimum hashes of non-empty shingle sets, one row per set."""
    factors = np.random.default_rng(seed).integers(1, 1 << 63, size, np.uint64) | np.uint64(1)
    found = np.empty((len(sets), size), np.uint32)
    for part in slices(np.array([len(s) for s in sets]), 50_000):
        flat = np.concatenate(sets[part])
        lengths = np.array([len(s) for s in sets[part]])
        starts = np.cumsum(lengths) - lengths
        for at, factor in enumerate(factors):
            found[part, at] = np.minimum.reduceat(((flat * factor) >> np.uint64(32)).astype(np.uint32), starts)
    return found


def same_share(payload: pd.Series, least: float) -> np.ndarray:
    """Which signatures agree in at least the share ``least`` of their hashes."""
    rows = np.stack([np.frombuffer(p, np.uint32) for p in payload])
    agreeing = np.zeros((len(rows), len(rows)), np.uint16)
    for column in rows.T:
        agreeing += column[:, None] == column[None, :]
    return agreeing >= least * rows.shape[1]


def jaccard_at_least(payload: pd.Series, least: float) -> np.ndarray:
    """Which shingle sets have a Jaccard similarity of at least ``least``."""
    sets = [np.asarray(p) for p in payload]
    lengths = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    linked = np.zeros((len(sets), len(sets)), bool)
    mark = np.zeros(int(flat.max()) + 1, np.int32)
    for at, (start, length) in enumerate(zip(starts, lengths)):
        mine = flat[start : start + length]
        mark[mine] = 1
        common = np.add.reduceat(mark[flat[start:]], starts[at:] - start)
        linked[at, at:] = common >= least * (length + lengths[at:] - common) - 1e-9
        mark[mine] = 0
    return linked | linked.T


def likely_rows(rows: DataFrame, wanted: DataFrame, key: str, size: int = FILTER_BITS) -> DataFrame:
    """The ``rows`` whose ``key``, a hash, is in ``wanted``, and a small share of the others.

    Each task gets a bitmap of the wanted hashes modulo ``size``, which has the
    same length however many there are. Before a join, this saves shuffling the
    texts of most rows that have no partner.
    """
    place = F.pmod(F.col(key), F.lit(size))
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bitmap = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmap), (F.bitmap_bucket_number(place) == F.col("bucket")) & marked, "left_semi")


def join_similar_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
    merge_rows: bool = False,
) -> DataFrame:
    """``docs`` with ``n_links``, ``class_id`` and ``kept``.

    ``n_links``: other rows whose Jaccard similarity is at least ``threshold``.
    ``class_id``: the smallest id that links lead to, the row's own included.
    ``kept``: true for one document of each class, the one whose id is ``class_id``.

    Texts with the same shingles are one class from the start and are never
    paired. Null and empty texts, and texts of blanks, link with nothing. A
    row with a null id links as any other and is kept only if its class has no
    other id. Rows equal in id and text are one document stored twice: both are
    kept or neither is. With ``merge_rows`` they are returned as one row. Other columns pass unchanged; input columns with one of the three names are replaced.
    """
    columns = others(docs, "n_links", "class_id", "kept")

    @F.pandas_udf("mark binary, signature binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            marks = np.full(len(texts), None, object)
            rows = np.full(len(texts), None, object)
            for part in slices(texts.str.len().fillna(0).to_numpy(np.int64) + 1, 4_000_000):
                sets = [shingles(t) for t in texts.iloc[part]]
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    found = signatures([sets[i] for i in full])
                    for i, row in zip(full, found):
                        marks[part.start + i] = xxhash.xxh3_128_digest(sets[i].tobytes())
                        rows[part.start + i] = row.tobytes()
            yield pd.DataFrame({"mark": marks, "signature": rows})

    @F.pandas_udf("array<long>")
    def shingled(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).view(np.int64) for t in texts])

    id_, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    # Two hashes that are never null stand for a row's id and text.
    keys = ["key_a", "key_b"]
    keyed = docs.select(
        packed(others(docs, "n_links", "class_id", "kept", text_column)).alias("row"),
        id_.alias("id"),
        text.alias("text"),
        F.xxhash64(id_, text).alias("key_a"),
        F.xxhash64(text, id_).alias("key_b"),
    )
    sketches = stage_table(keyed.select(*keys, "id", sketched("text").alias("s")).select(*keys, "id", "s.*"), "sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", *keys))
    classes = (
        sketches.where("mark is not null")
        .groupBy("mark")
        .agg(F.count("*").alias("copies"), first.alias("first"), F.any_value("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = stage_table(classes, "text-classes")

    depth = prefix_depth(threshold, recall)
    prefixes = [F.xxhash64(F.lit(t), F.substring("signature", 1 + 4 * DEPTH * t, 4 * depth)) for t in range(TREES)]
    met = classes.select(F.explode(F.array(*prefixes)).alias("group"), "node", F.lit(1).alias("weight"))
    # The hashes estimate the similarity; three standard errors of leeway keep true pairs.
    least = threshold - 3 * (threshold * (1 - threshold) / (TREES * DEPTH)) ** 0.5
    candidates = compare_groups(met, lambda payload: same_share(payload, least), classes.select("node", F.col("signature").alias("payload")))

    def with_shingles(members: DataFrame) -> DataFrame:
        wanted = stage_table(members.select("first.key_a", "first.key_b", F.struct("group", "node", "weight").alias("member")), "compared")
        found = likely_rows(keyed.select(*keys, "text"), wanted, "key_a").join(wanted, keys)
        found = found.groupBy(*keys).agg(F.first("member").alias("member"), F.first("text").alias("text"))
        return stage_table(found.select("member.*", shingled("text").alias("payload")), "shingles")

    linked = link_classes(classes.drop("signature"), candidates, with_shingles, lambda payload: jaccard_at_least(payload, threshold))
    results = (
        sketches.select(*keys, "mark").distinct()
        .join(linked, "mark")
        .select(
            *keys,
            "n_links",
            F.col("group_first.id").alias("class_id"),
            (F.col("group_first.key_a") == F.col("key_a")).alias("kept"),
        )
    )
    # Merged before the join, which deals rows by the same keys: texts are shuffled no more often than without it.
    rows = keyed.dropDuplicates(keys) if merge_rows else keyed
    return rows.join(results, keys, "left").select(
        *[(F.col("text") if c.lower() == text_column.lower() else F.col("row").getField(c)).alias(c) for c in columns],
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
    )
