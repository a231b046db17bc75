"""Group the spelling variants of a corpus: words that differ by one letter.

The words of a partition form a minimal acceptor, a finite-state machine whose
states are shared by all words that end alike. Composed with a machine that
makes exactly one edit, and with the acceptor again, it accepts the pairs of
words that are one inserted, deleted or replaced letter apart. The composition
is evaluated from the last states back to the first, so each shared state is
handled once.

A partition holds the words that leave the initial state by the same half. Two
words one edit apart share their first half or their second, so every pair
meets in a partition of words that begin alike or of words that end alike, and
no task needs the whole vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.linking import whole_groups
from rankscope.sources.staging import stage_table

# Words are runs of Latin letters, of which only A to Z are put in lower case.
WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS, LEAST_COUNT = 6, 5
# A word is a variant of a near word that is at least this many times as frequent.
TIMES = 5

Pairs = tuple[np.ndarray, np.ndarray]


def word_counts(docs: DataFrame, text_column: str = "text", letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: words of at least ``letters`` letters that occur ``count`` times or more in whole texts."""
    text = F.translate(F.col(f"`{text_column}`"), CAPITALS, SMALL)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


class Acceptor:
    """The smallest machine that accepts exactly the given sorted words.

    State ``s`` has ``moves[s]`` (letter to next state and number of words
    before those), ``final[s]`` and ``size[s]`` words. A state's number is higher
    than those it leads to. Words are known by their place in sorted order.
    """

    def __init__(self, words: list[str]):
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        known: dict[tuple, int] = {}
        # States on the path of the latest word, still open to further words.
        path: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        before = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(known, *path.pop())
                path[-1][1].append((before[len(path) - 1], state))

        for word in words:
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            close(shared)
            path += [([False], []) for _ in word[shared:]]
            path[-1][0][0] = True
            before = word
        close(0)
        self.start = self._state(known, *path.pop())

    def _state(self, known: dict[tuple, int], final: list[bool], moves: list[tuple[str, int]]) -> int:
        key = (final[0], *moves)
        if key not in known:
            known[key] = len(self.moves)
            size, table = int(final[0]), {}
            for letter, to in moves:
                table[letter] = to, size
                size += self.size[to]
            self.moves.append(table)
            self.final.append(final[0])
            self.size.append(size)
        return known[key]


def common(words: Acceptor, left: int, right: int) -> list[tuple[int, int]]:
    """Places, counted from the two states, of the endings that both accept."""
    found, waiting = [], [(left, right, 0, 0)]
    while waiting:
        left, right, i, j = waiting.pop()
        if left == right:
            found += [(i + k, j + k) for k in range(words.size[left])]
            continue
        if words.final[left] and words.final[right]:
            found.append((i, j))
        from_left, from_right = words.moves[left], words.moves[right]
        for letter in from_left.keys() & from_right.keys():
            (to, skip), (other, other_skip) = from_left[letter], from_right[letter]
            waiting.append((to, other, i + skip, j + other_skip))
    return found


def edited_here(words: Acceptor, state: int) -> list[tuple[int, int]]:
    """Pairs of endings of ``state`` that differ by an edit of the very next letter.

    An inserted letter must differ from the one after it, so that each pair has one edit only.
    """
    found = []
    moves = list(words.moves[state].items())
    for at, (letter, (to, skip)) in enumerate(moves):
        for _, (other, other_skip) in moves[at + 1 :]:
            found += [(skip + i, other_skip + j) for i, j in common(words, to, other)]
        if words.final[state] and words.final[to]:
            found.append((0, skip))
        after = words.moves[to]
        for following, (short, short_skip) in moves:
            if following != letter and following in after:
                long, long_skip = after[following]
                found += [(short_skip + i, skip + long_skip + j) for i, j in common(words, short, long)]
    return found


def one_edit_pairs(words: list[str]) -> Pairs:
    """Places of all pairs of sorted words that are one edit apart, each pair once."""
    acceptor = Acceptor(words)
    below: list[np.ndarray] = []
    for state, moves in enumerate(acceptor.moves):
        parts = [np.array(edited_here(acceptor, state), np.int64).reshape(-1, 2)]
        parts += [below[to] + skip for to, skip in moves.values() if len(below[to])]
        below.append(np.concatenate(parts))
    pairs = below[acceptor.start]
    return pairs[:, 0], pairs[:, 1]


def near_words(group: str, words: list[str], counts: np.ndarray) -> pd.DataFrame:
    """For the words of one partition: number of near words, and the most frequent of these.

    ``group`` starts with the length of the shorter word of the pairs to find
    and ``<`` for words that begin alike or ``>`` for words that end alike.
    """
    shorter, ends = int(group.split(" ", 1)[0][:-1]), group.split(" ", 1)[0][-1] == ">"
    half = shorter // 2
    rests = [w[: len(w) - (shorter - half)] if ends else w[half:] for w in words]
    order = sorted(range(len(words)), key=rests.__getitem__)
    left, right = (np.array(order)[side] for side in one_edit_pairs([rests[i] for i in order]))
    lengths = np.array([len(w) for w in words])
    wanted = np.minimum(lengths[left], lengths[right]) == shorter
    if ends:  # pairs that also begin alike are found there
        starts = np.unique([w[:half] for w in words], return_inverse=True)[1]
        wanted &= starts[left] != starts[right]
    left, right = np.concatenate([left[wanted], right[wanted]]), np.concatenate([right[wanted], left[wanted]])
    by_count = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[by_count] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, left, rank[right])
    near = np.bincount(left, minlength=len(words))
    hit = np.flatnonzero(near)
    chosen = np.array(by_count, np.int64)[best[hit]]
    text = np.array(words, object)
    return pd.DataFrame({"word": text[hit], "near": near[hit], "best_n": counts[chosen], "best": text[chosen]})


def most_frequent_neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n``, ``word``) of every word of ``words`` that has near words."""
    length = F.length("word")

    def groups(shorter: F.Column) -> list[F.Column]:
        half = F.floor(shorter / 2).cast("int")
        return [
            F.concat(shorter, F.lit("< "), F.substring("word", F.lit(1), half)),
            F.concat(shorter, F.lit("> "), F.right("word", shorter - half)),
        ]

    # A word is the shorter or equal one of a pair, or the longer one.
    placed = words.select(F.explode(F.array(*groups(length), *groups(length - 1))).alias("group"), "word", "n")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "group"):
            group, word, n = frame["group"].to_numpy(), frame.word.tolist(), frame.n.to_numpy()
            edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
            parts = [near_words(group[a], word[a:b], n[a:b]) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]
            if parts:
                yield pd.concat(parts, ignore_index=True)

    sorted_groups = placed.repartition("group").sortWithinPartitions("group")
    parts = sorted_groups.mapInPandas(found, "word string, near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return parts.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))


def last_forms(variants: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``, where the steps from ``word`` to ``form`` end after at most ``longest`` of them.

    Each round doubles the steps taken and is written to the shared checkpoint folder.
    """
    reached = stage_table(variants.select("word", F.col("form").alias("root")), "forms")
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stage_table(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return reached


def group_spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with its usual form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has ``word`` (distinct, two letters at least) and ``n``. A word's ``form`` is
    its most frequent near word (the smallest of equals) if that occurs
    ``TIMES`` times as often, else null; ``root`` follows forms to the last one,
    and is the word itself if it has none. ``n_near`` counts all near words.
    """
    vocabulary = stage_table(words.select("word", "n"), "vocabulary")
    neighbours = most_frequent_neighbours(vocabulary)
    usual = -F.col("best.n") >= TIMES * F.col("n")
    judged = stage_table(
        vocabulary.join(neighbours, "word", "left").select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each step multiplies the count, which bounds how many there can be.
    least, most = judged.agg(F.min("n"), F.max("n")).first()
    longest = int(math.log(most / least, TIMES)) + 1 if most else 0
    roots = last_forms(judged.where("form is not null"), longest)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
