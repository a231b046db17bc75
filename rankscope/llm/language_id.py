"""Recognise the language of a text by how few known phrases it falls into.

A suffix automaton per language holds every substring of some labelled text.
A document is cut greedily into phrases, each the longest stretch that occurs
in the language's text. The cross-parsing entropy, phrases times log2 of the
automaton's text length per character, is lowest for the language that the
document is written in.

The labelled text per language is a sample of bounded size
(``characters`` per language), drawn from all training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.columns import with_results
from rankscope.llm.sequences import Lanes, slices

CHARACTERS = 32_000
SNIPPET = 500
# A document is parsed in blocks of this many characters, each starting a new phrase.
BLOCK = 512
WORD_GAP = 0
UNKNOWN = "und"


@dataclass
class Automaton:
    """Moves of an automaton, stored without the gaps that a table of states and letters would have.

    The rows of all states lie in one array, shifted so that their moves fall
    into each other's gaps: state ``s`` moves by letter ``c`` to ``target[base[s] + c]``
    if ``owner`` has ``s`` there, else nowhere. State 0 has no moves and state 1 is the start.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    def move(self, state: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
        """The states that follow; 0 means that the phrase ends."""
        at = self.base[state] + letter
        return np.where(self.owner[at] == state, self.target[at], 0)


@dataclass
class LanguageModels:
    """``codes`` maps code points to letter codes; ``automata[i]`` holds the text of ``languages[i]``."""

    languages: list[str]
    codes: np.ndarray
    automata: list[Automaton]
    bits: np.ndarray


def letter_codes(letters: list[str]) -> np.ndarray:
    """Code per code point: 0 for what is no letter, 1 on for ``letters`` in either case, one more for all other letters."""
    alphabetic = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.where(alphabetic, np.int32(len(letters) + 1), np.int32(WORD_GAP))
    for code, letter in enumerate(letters, 1):
        for variant in {letter, letter.upper()}:
            if len(variant) == 1:
                codes[ord(variant)] = code
    return codes


def encode(text: str, codes: np.ndarray) -> np.ndarray:
    """Letter codes of a text, with every stretch of other characters as one word gap."""
    found = codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = found != WORD_GAP
    keep[1:] |= found[:-1] != WORD_GAP
    return found[keep]


def packed(moves: list[dict[int, int]], letters: int) -> Automaton:
    """Shift the rows of states with several moves, the fullest first, to where they fit; single moves fill the gaps."""
    reach = 4096
    free = np.ones(2 * (sum(map(len, moves)) + letters + reach), bool)
    base = np.zeros(len(moves), np.int64)
    start = 0
    for state in sorted((s for s, row in enumerate(moves) if len(row) > 1), key=lambda s: -len(moves[s])):
        row = np.fromiter(moves[state], np.int64)
        while True:
            fits = np.logical_and.reduce([free[start + c : start + c + reach] for c in row])
            if fits.any():
                break
            start += reach // 2
            if start + letters + 2 * reach > len(free):
                free = np.concatenate([free, np.ones_like(free)])
        base[state] = start + int(fits.argmax())
        free[base[state] + row] = False
    single = [(state, *row) for state, row in enumerate(moves) if len(row) == 1]
    gaps = letters + np.flatnonzero(free[letters:])[: len(single)]
    for (state, letter), gap in zip(single, gaps.tolist()):
        base[state] = gap - letter
    owner = np.zeros(int(base.max()) + letters + 1, np.uint16 if len(moves) < 1 << 16 else np.uint32)
    target = np.zeros_like(owner)
    for state, row in enumerate(moves):
        for letter, to in row.items():
            owner[base[state] + letter], target[base[state] + letter] = state, to
    return Automaton(base.astype(np.int32), owner, target)


def suffix_automaton(symbols: np.ndarray, letters: int) -> Automaton:
    """The smallest automaton that accepts all substrings; letter codes are below ``letters``."""
    moves: list[dict[int, int]] = [{}, {}]
    link, longest, last = [0, 0], [0, 0], 1
    for symbol in symbols.tolist():
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        state = last
        while state and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state:
            target = moves[state][symbol]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return packed(moves, letters)


def train(samples: dict[str, str]) -> LanguageModels:
    """Automata for each language's sample text, over all letters of all samples."""
    letters = pd.Series(list("".join(samples.values()).lower())).value_counts()
    known = sorted((c for c in letters.index if c.isalpha()), key=lambda c: (-letters[c], c))
    codes = letter_codes(known)
    languages = sorted(samples)
    encoded = [encode(samples[name], codes) for name in languages]
    return LanguageModels(
        languages, codes, [suffix_automaton(e, len(known) + 2) for e in encoded], np.array([np.log2(max(len(e), 2)) for e in encoded])
    )


def count_phrases(symbols: np.ndarray, lanes: Lanes, automaton: Automaton) -> np.ndarray:
    """Phrases that each block of ``lanes`` falls into, by the greedy longest match."""
    state = np.zeros(len(lanes.order), np.int64)
    phrases = np.zeros(len(lanes.order), np.int64)
    for at in lanes.steps():
        symbol = symbols[at]
        running = len(at)
        following = automaton.move(state[:running], symbol)
        ended = np.flatnonzero(following == 0)
        phrases[ended] += 1
        following[ended] = automaton.move(1, symbol[ended])
        state[:running] = following
    found = np.empty_like(phrases)
    found[lanes.order] = phrases
    return found


def predict(texts: list[str | None], models: LanguageModels) -> tuple[list[str], np.ndarray]:
    """Language and score of each text.

    The score is the runner-up's entropy over the sum of both, doubled less
    one: 0 for a tie, near 1 for a clear winner.
    """
    encoded = [encode(t or "", models.codes) for t in texts]
    lengths = np.array([len(e) for e in encoded], np.int64)
    has_letter = np.array([bool(e.any()) for e in encoded], bool)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(texts)), blocks)
    ordinal = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    lanes = Lanes(np.minimum(BLOCK, lengths[owner] - ordinal * BLOCK))
    symbols = np.concatenate([*encoded, np.zeros(0, np.int32)]).astype(np.int64)
    entropy = np.stack(
        [np.bincount(owner, count_phrases(symbols, lanes, a), len(texts)) * b for a, b in zip(models.automata, models.bits)]
    )
    ranked = np.argsort(entropy, axis=0, kind="stable")
    best = entropy[ranked[0], np.arange(len(texts))]
    second = entropy[ranked[min(1, len(ranked) - 1)], np.arange(len(texts))]
    score = np.where(has_letter, (second - best) / np.maximum(second + best, 1e-9), 0.0) if len(ranked) > 1 else has_letter * 1.0
    return [models.languages[i] if ok else UNKNOWN for i, ok in zip(ranked[0], has_letter)], score


def language_samples(labelled: DataFrame, characters: int = CHARACTERS, seed: int = 7) -> dict[str, str]:
    """About ``characters`` characters of text per language, as snippets from texts drawn over all rows.

    ``labelled`` has columns ``text`` and ``lang``. Equal texts are drawn once.
    """
    usable = labelled.where("lang is not null and text rlike '[\\\\p{L}]'")
    wanted = -(-characters // SNIPPET)
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 40)) / float(1 << 40)
    offset = 1 + F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.greatest(F.length("text") - SNIPPET, F.lit(1)))
    # Copies share a draw, so the share to keep follows from the number of different texts.
    totals = usable.groupBy("lang").agg(F.approx_count_distinct(draw).alias("texts"))
    few = (
        # One row per language: as few as the automata that each task holds in memory.
        usable.join(F.broadcast(totals), "lang")
        .select("lang", draw.alias("draw"), F.substring("text", offset.cast("int"), F.lit(SNIPPET)).alias("snippet"), "texts")
        .where(F.col("draw") * F.col("texts") <= 4 * wanted)
        .groupBy("lang", "draw")
        .agg(F.min("snippet").alias("snippet"))
        .toPandas()
        .sort_values(["lang", "draw"])
    )
    texts = {str(lang): " ".join(group.snippet)[: characters + characters // 8] for lang, group in few.groupby("lang")}
    # Several short snippets may hold less than a long one, so all languages are cut to the shortest sample if it is close.
    return {lang: text[:characters] for lang, text in texts.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame, text_column: str = "text", characters: int = CHARACTERS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), learnt from ``labelled`` (columns ``text``, ``lang``).

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if nothing is labelled. Equal entropies go to the language that sorts
    first. Every row stays; input columns with one of the two names are replaced.
    """
    samples = language_samples(labelled, characters)
    models = docs.sparkSession.sparkContext.broadcast(train(samples)) if samples else None

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [pd.DataFrame({"lang_pred": pd.Series(dtype=object), "score": pd.Series(dtype=float)})]
            for part in slices(texts.str.len().fillna(0).to_numpy(np.int64) + 1, 2_000_000):
                if models is None:
                    size = len(texts.iloc[part])
                    parts.append(pd.DataFrame({"lang_pred": [UNKNOWN] * size, "score": [0.0] * size}))
                else:
                    names, scores = predict(texts.iloc[part].tolist(), models.value)
                    parts.append(pd.DataFrame({"lang_pred": names, "score": scores}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    return with_results(
        docs, identified(F.col(f"`{text_column}`")), lambda found: {"lang_pred": found["lang_pred"], "score": found["score"]}
    )
