"""Encode texts to sentencepiece ids with a merge-type model, and decode ids to text.

A merge-type model joins adjacent symbols, best piece first, until nothing
joins. Which pieces remain can be told without replaying the merges of a whole
text: a row of pieces is the encoding exactly if every two neighbours would
stay apart when the two alone are merged anew. So a text is covered from the
left, the longest piece first. If a piece doesn't fit its neighbour, the next
shorter one is tried; if none fits, the piece before is taken back, and the
position where it ended is marked in a bitfield as one that no encoding has a
boundary at. Each position fails at most once, so time grows with the length.

No piece of a model that keeps words apart has a word start inside, so words
are encoded one by one, and each worker keeps the ids of recent short ones.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from math import inf

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankscope.llm.columns import with_results

# What the library writes for a space.
SPACE = "▁"
CACHED_WORDS, CACHED_PAIRS, SHORT_WORD = 1 << 18, 1 << 18, 64
NONE = -1


class PieceEncoder:
    """The encoding side of one model: pieces by text, their matches, and which of them stay apart."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        of = self.library
        ids = [i for i in range(of.get_piece_size()) if not (of.is_control(i) or of.is_unknown(i) or of.is_byte(i))]
        self.text = {i: of.id_to_piece(i) for i in ids}
        self.length = {i: len(text) for i, text in self.text.items()}
        self.id = {text: i for i, text in self.text.items()}
        if any(letter not in self.id for text in self.id for letter in text):
            raise ValueError("the model has pieces with characters that are no pieces themselves")
        self.score = {text: of.get_score(i) for text, i in self.id.items()}
        self.begin, self.end = (array("I", [i]).tobytes() for i in (of.bos_id(), of.eos_id()))
        self.bytes = [of.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.shorter = {i: self._longest_start(text[:-1]) for i, text in self.text.items()}
        self.matches = ahocorasick.Automaton()
        for text, i in self.id.items():
            self.matches.add_word(text, (i, len(text)))
        self.matches.make_automaton()
        joined = any(re.search(f"[^{SPACE}]{SPACE}", text) for text in self.id)
        self.words = re.compile("(?s:.+)" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.history = cache(lambda piece: self.merges(self.text[piece]))
        self.stay_apart = lru_cache(CACHED_PAIRS)(self._stay_apart)
        self.short_word = lru_cache(CACHED_WORDS)(self._word_ids)

    def _longest_start(self, text: str) -> int:
        """The longest piece that ``text`` starts with."""
        return next((self.id[text[:n]] for n in range(len(text), 0, -1) if text[:n] in self.id), NONE)

    def merges(self, text: str) -> tuple[list[float], list[str], list[str]]:
        """Merge a short text: best score first, leftmost among equals.

        Returns the score of every merge in turn, and the first and the last
        symbol of the text before, between and after the merges.
        """
        symbols, scores, first, last = list(text), [], [text[0]], [text[-1]]
        while joined := [(-self.score[a + b], at) for at, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.score]:
            cost, at = min(joined)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            scores.append(-cost)
            first.append(symbols[0])
            last.append(symbols[-1])
        return [*scores, -inf], first, last

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if two pieces side by side merge to themselves and not with each other.

        The merges inside each run as they would alone, the better one first,
        until the symbols at the border join before the next of them. Without
        ``left``, true if ``right`` merges to itself.
        """
        inner, first, _ = self.history(right)
        if left == NONE:
            return first[-1] == self.text[right]
        outer, _, last = self.history(left)
        i = j = 0
        while i < len(outer) and j < len(inner):
            across = self.score.get(last[i] + first[j], -inf)
            if across > outer[i] and across >= inner[j]:
                return False
            if outer[i] == inner[j] == -inf:
                break
            if outer[i] >= inner[j]:
                i += 1
            else:
                j += 1
        return last[-1] == self.text[left] and first[-1] == self.text[right]

    def _longest_matches(self, word: str) -> list[int]:
        """For each position the longest piece that starts there; none if the model lacks its character."""
        longest = [NONE] * len(word)
        for end, (piece, length) in self.matches.iter(word):
            longest[end + 1 - length] = piece
        return longest

    def _cover(self, longest: list[int], start: int, end: int) -> list[int]:
        """Ids of the characters from ``start`` to ``end``, all of which the model knows."""
        length, shorter, stay_apart = self.length, self.shorter, self.stay_apart
        failed = bytearray((end - start) // 8 + 1)
        ids, at, before, piece = [], start, NONE, longest[start]
        while at < end:
            while piece != NONE:
                after = at + length[piece]
                if not failed[(after - start) >> 3] >> ((after - start) & 7) & 1 and stay_apart(before, piece):
                    break
                piece = shorter[piece]
            if piece != NONE:
                ids.append(piece)
                at, before = after, piece
                piece = longest[at] if at < end else NONE
            else:
                failed[(at - start) >> 3] |= 1 << ((at - start) & 7)
                at -= length[before]
                piece = shorter[ids.pop()]
                before = ids[-1] if ids else NONE
        return ids

    def _word_ids(self, word: str) -> bytes:
        longest = self._longest_matches(word)
        if NONE not in longest:
            return array("I", self._cover(longest, 0, len(word))).tobytes()
        ids, start = array("I"), 0
        for at in [i for i, piece in enumerate(longest) if piece == NONE] + [len(word)]:
            if at > start:
                ids.extend(self._cover(longest, start, at))
            if at < len(word):
                ids.extend(self.bytes[b] for b in word[at].encode())
            start = at + 1
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids of one whole text between the begin and end ids."""
        words = self.words(self.library.normalize(text)) if text else []
        inside = [self.short_word(w) if len(w) < SHORT_WORD else self._word_ids(w) for w in words]
        return b"".join([self.begin, *inside, self.end])

    def decode(self, packed: bytes) -> str:
        """The text that packed ids stand for."""
        return self.library.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(maxsize=2)
def load_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, made once per worker."""
    return PieceEncoder(model)


class SentencePieceCodec:
    """Columns that encode and decode with one model file, sent once to each executor."""

    def __init__(self, spark: SparkSession, model_file: str):
        with open(model_file, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def decode(self, ids: Column) -> Column:
        """The text of packed ids; null ids give null."""
        model = self.model

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = load_encoder(model.value)
            for packed in batches:
                yield pd.Series([None if p is None else encoder.decode(p) for p in packed], dtype=object)

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """``token_ids`` (packed little-endian unsigned 32-bit integers) and the text ``decoded`` from them."""
        model = self.model

        @F.pandas_udf("token_ids binary, decoded string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder = load_encoder(model.value)
            for texts in batches:
                packed = [encoder.encode(t or "") for t in texts]
                yield pd.DataFrame({"token_ids": packed, "decoded": [encoder.decode(p) for p in packed]}, dtype=object)

        return both(text)


def encode_with_pieces(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed), ``n_tokens`` and ``decoded`` (the text the ids stand for).

    Every text gets the model's begin and end ids; null and empty texts have
    nothing else. Every row stays, repeated rows too. Input columns with one
    of the three names are replaced, all others stay as they are.
    """
    found = SentencePieceCodec(docs.sparkSession, model_file).round_trip(F.col(f"`{text_column}`"))
    return with_results(
        docs,
        found,
        lambda f: {
            "token_ids": f["token_ids"],
            "n_tokens": (F.length(f["token_ids"]) / 4).cast("long"),
            "decoded": f["decoded"],
        },
    )
