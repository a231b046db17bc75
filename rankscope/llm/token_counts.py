"""Count the byte-pair tokens of texts without producing token ids.

A text is split into pieces by the tokenizer's pattern. Each piece starts as
one symbol per byte in a linked list; a heap yields the adjacent pair with the
lowest merge rank, again and again, until no pair can merge. The piece's count
is its number of bytes less its merges. Pieces repeat, so each Python worker
keeps the counts of recent ones in a cache of fixed size.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# The split pattern of byte-level tokenizer files.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 1 << 18


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def merged_length(piece: bytes, ranks: dict[tuple[str, str], int], letters: dict[int, str]) -> int:
    """Number of tokens of one piece: its bytes less the merges that apply."""
    symbols: list[str | None] = [letters[b] for b in piece]
    count = len(symbols)
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    heap = [(ranks[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    end = count
    while heap:
        _, left, first, second = heapq.heappop(heap)
        right = after[left]
        if right >= end or symbols[left] != first or symbols[right] != second:
            continue  # one of the two has merged since
        symbols[left], symbols[right] = first + second, None
        after[left] = after[right]
        if after[left] < end:
            before[after[left]] = left
        count -= 1
        for at in (before[left], left):
            if at >= 0 and after[at] < end and (pair := (symbols[at], symbols[after[at]])) in ranks:
                heapq.heappush(heap, (ranks[pair], at, *pair))
    return count


@lru_cache(maxsize=2)
def token_counter(vocabulary: bytes) -> Callable[[str], int]:
    """A function that counts the tokens of a text by a byte-level tokenizer file's content.

    The file's special tokens count as one token each wherever their text
    stands, which is the tokenizers library's default.
    """
    content = json.loads(vocabulary)
    merges = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
    ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
    letters = byte_letters()
    pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
    special = [regex.escape(t["content"]) for t in content["added_tokens"]]
    cut = regex.compile("|".join(sorted(special, key=len, reverse=True))).split if special else lambda text: [text]

    @lru_cache(maxsize=CACHED_PIECES)
    def short(piece: str) -> int:
        return merged_length(piece.encode(), ranks, letters)

    def piece_length(piece: str) -> int:
        """Long pieces stay out of the cache, whose size then has a bound in bytes too."""
        return short(piece) if len(piece) < 64 else merged_length(piece.encode(), ranks, letters)

    def count(text: str) -> int:
        parts = cut(text)
        return len(parts) - 1 + sum(sum(map(piece_length, pieces(p))) for p in parts)

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text", limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Null texts count as empty: no bytes, no tokens. Every row stays; input
    columns with one of the three names are replaced.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(vocabulary.value)
        for texts in batches:
            yield pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    text = F.col(f"`{text_column}`")
    counts = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": counted(text)})
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
