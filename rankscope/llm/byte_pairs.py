"""Encode texts to byte-pair token ids and decode ids to bytes, with a tiktoken rank file.

Ids travel packed: a binary of little-endian unsigned 32-bit integers, the
form in which training jobs store token streams.

The tokenizer's regular expression runs over one text at a time and fails on
very long runs of white space. Long texts are therefore cut first, only where
white space follows something else: no match of the split pattern spans such
a place, so the ids are those of the uncut text. A stretch without such a
place is matched here, and its matches are merged one by one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rankscope.llm.columns import with_results
from rankscope.llm.sequences import slices

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_TEXT = 50_000
# Characters, or bytes of ids, that are handled at a time, so that memory doesn't grow with the length of a batch's texts.
HANDLED = 1_000_000
_BOUNDARY = re.compile(r"(?<=\S)(?=\s)")


@lru_cache(maxsize=4)
def load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    """The encoding of a rank file's content: one base64 token and its rank per line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Cut a text into chunks of about ``size`` characters that never split a match."""
    start = 0
    while len(text) - start > size:
        cut = _BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def portions(values: pd.Series, size: int = HANDLED) -> Iterator[pd.Series]:
    """Consecutive parts of a batch of texts or binaries, each about ``size`` long in all."""
    for part in slices(values.str.len().fillna(0).to_numpy(np.int64) + 1, size):
        yield values.iloc[part]


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def unpack(packed: bytes) -> list[int]:
    """The ids that ``pack`` packed."""
    return np.frombuffer(packed, "<u4").tolist()


def encode_text(encoding: tiktoken.Encoding, pattern: regex.Pattern, text: str) -> list[int]:
    """Token ids of one whole text, special tokens treated as ordinary text."""
    if len(text) <= LONG_TEXT:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for chunk in safe_chunks(text):
        if len(chunk) <= 2 * LONG_TEXT:
            ids += encoding.encode_ordinary(chunk)
        else:
            for match in pattern.finditer(chunk):
                ids += encoding._encode_single_piece(match.group())
    return ids


class BytePairCodec:
    """Columns that encode and decode with one rank file, sent once to each executor."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def encode(self, text: Column) -> Column:
        """Packed token ids of each text; a null text gives no ids, as an empty one does."""
        ranks, pattern = self.ranks, self.pattern

        @F.pandas_udf(BinaryType())
        def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoding, matcher = load_encoding(ranks.value, pattern), regex.compile(pattern)
            for texts in chain.from_iterable(map(portions, batches)):
                yield pd.Series([pack(encode_text(encoding, matcher, t or "")) for t in texts], dtype=object)

        return packed(text)

    def decode(self, ids: Column) -> Column:
        """The raw bytes that packed ids stand for; null ids give null."""
        ranks, pattern = self.ranks, self.pattern

        @F.pandas_udf(BinaryType())
        def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoding = load_encoding(ranks.value, pattern)
            for packed in chain.from_iterable(map(portions, batches)):
                yield pd.Series([None if p is None else encoding.decode_bytes(unpack(p)) for p in packed], dtype=object)

        return raw(ids)

    def round_trip(self, text: Column) -> Column:
        """``token_ids`` as from ``encode`` and ``decoded`` as from ``decode``, both from one Python worker per task."""
        ranks, pattern = self.ranks, self.pattern

        @F.pandas_udf("token_ids binary, decoded binary")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoding, matcher = load_encoding(ranks.value, pattern), regex.compile(pattern)
            for texts in chain.from_iterable(map(portions, batches)):
                packed = [pack(encode_text(encoding, matcher, t or "")) for t in texts]
                decoded = [encoding.decode_bytes(unpack(p)) for p in packed]
                yield pd.DataFrame({"token_ids": packed, "decoded": decoded}, dtype=object)

        return both(text)


def encode_documents(docs: DataFrame, rank_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed), ``n_tokens`` and ``decoded`` (the bytes the ids stand for).

    Null and empty texts get no tokens. Every row stays, repeated rows too;
    input columns with one of the three names are replaced.
    """
    return with_results(
        docs,
        BytePairCodec(docs.sparkSession, rank_file).round_trip(F.col(f"`{text_column}`")),
        lambda found: {
            "token_ids": found["token_ids"],
            "n_tokens": (F.length(found["token_ids"]) / 4).cast("long"),
            "decoded": found["decoded"],
        },
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
