"""Score texts with a hidden Markov language model trained by Baum-Welch.

Words are counted over all training texts. The most frequent words are symbols
of their own; every other word belongs to a class by its last two bytes, and
its probability is that of the class times its smoothed share of the class.
Latent states emit symbols, so the model's size has a bound while the word
counts grow with the corpus.

Word counts stay distributed. A text's frequent words are looked up in a
broadcast table of bounded size; the others are joined with the counts by
word, where no key is hot because the frequent ones are gone.

The model starts from a small sample. Each sweep then runs forward-backward
over every training text, and the expected counts are summed over partitions.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.columns import others, packed
from rankscope.llm.sampling import bounded_sample
from rankscope.llm.sequences import Lanes, slices
from rankscope.sources.staging import stage_table

FREQUENT_WORDS = 65_536
SYMBOL_WORDS = 4_096
CLASSES = 512
STATES = 8
SWEEPS = 2
FIRST_DOCUMENTS = 400
END = SYMBOL_WORDS + CLASSES
SYMBOLS = END + 1


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lowered, cut at spaces, tabs and line breaks."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def class_of(word: bytes) -> int:
    """The class symbol of a word that is no symbol of its own."""
    return SYMBOL_WORDS + zlib.crc32(word[-2:]) % CLASSES


@dataclass
class Vocabulary:
    """``frequent``: word to its number; ``symbols``, ``bits`` and ``inside`` hold a value for each number.

    ``bits`` is log10(count + 0.5), ``inside`` log10 of the word's share of its
    symbol, ``class_bits`` log10 of each class's smoothed size. ``tokens`` and
    ``distinct`` count the training tokens, ``ends`` the training texts.
    """

    frequent: dict[bytes, int]
    symbols: np.ndarray
    bits: np.ndarray
    inside: np.ndarray
    class_bits: np.ndarray
    tokens: int
    distinct: int
    ends: int


@dataclass
class HiddenMarkovModel:
    """Probabilities: ``start[z]``, ``move[z, next]`` and ``emit[symbol, z]``."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all rows of ``texts``. Each batch is counted before the shuffle."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.text:
                found.update(words_of(text))
            yield pd.DataFrame({"word": list(found), "count": list(found.values())})

    return texts.select("text").mapInPandas(counted, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> pd.DataFrame:
    """At most ``most`` words with the highest counts, most frequent first.

    A histogram over bands of counts tells from which count on the words are
    few enough, so only these words leave the executors. A band is taken whole or not at all.
    """
    band = F.floor(F.log2("count") * 64)
    bands = counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).toPandas().sort_values("band", ascending=False)
    taken = bands.band[bands.words.cumsum() <= most]
    if taken.empty:
        return pd.DataFrame({"word": pd.Series(dtype=object), "count": pd.Series(dtype=np.int64)})
    return counts.where(band >= int(taken.min())).toPandas().sort_values(["count", "word"], ascending=[False, True], ignore_index=True)


def build_vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    """The bounded part of the counts: frequent words, class sizes and totals."""
    top = frequent_words(counts)
    words = [bytes(w) for w in top.word]
    symbols = np.array([i if i < SYMBOL_WORDS else class_of(w) for i, w in enumerate(words)], np.int64)

    def sized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            symbols = [class_of(bytes(w)) for w in batch.word]
            yield pd.DataFrame({"symbol": symbols, "count": batch["count"], "words": 1}).groupby("symbol", as_index=False).sum()

    classes = (
        counts.mapInPandas(sized, "symbol int, count long, words long")
        .groupBy("symbol")
        .agg(F.sum("count").alias("count"), F.sum("words").alias("words"))
        .toPandas()
    )
    count, distinct = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    count[classes.symbol], distinct[classes.symbol] = classes["count"], classes.words
    tokens, known = int(count.sum()) + ends, int(distinct.sum()) + (ends > 0)
    for word, times in zip(words[:SYMBOL_WORDS], top["count"]):  # these have left their classes
        count[class_of(word)] -= times
        distinct[class_of(word)] -= 1
    class_bits = np.log10(count + 0.5 * (distinct + 1))
    bits = np.log10(top["count"].to_numpy(float) + 0.5)
    inside = np.where(symbols < SYMBOL_WORDS, 0.0, bits - class_bits[symbols])
    return Vocabulary({w: i for i, w in enumerate(words)}, symbols, bits, inside, class_bits, tokens, known, ends)


def read_text(text: str | None, vocabulary: Vocabulary) -> tuple[bytes, int, float, float, int, dict[bytes, int]]:
    """One text as symbols, plus what its words add to the scores.

    Returns packed symbols, number of tokens, sum of log10(count + 0.5) over
    frequent words and the end, the part of the symbols' words within their
    classes, the number of known tokens so far, and the other words' counts.
    """
    words = words_of(text)
    numbers = np.fromiter(map(vocabulary.frequent.get, words, repeat(-1)), np.int64, len(words))
    symbols = np.full(len(words) + 1, END, np.uint16)
    frequent = numbers >= 0
    known = numbers[frequent]
    symbols[:-1][frequent] = vocabulary.symbols[known]
    rare = np.flatnonzero(~frequent).tolist()
    symbols[rare] = classes = [class_of(words[at]) for at in rare]
    weight = np.log10(vocabulary.ends + 0.5) + vocabulary.bits[known].sum()
    inside = vocabulary.inside[known].sum() - vocabulary.class_bits[classes].sum() if rare else vocabulary.inside[known].sum()
    others = Counter(words[at] for at in rare)
    return symbols.tobytes(), len(symbols), float(weight), float(inside), len(known) + (vocabulary.ends > 0), others


def forward(symbols: np.ndarray, lanes: Lanes, model: HiddenMarkovModel, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Log10 probability of each sequence by the scaled forward recursion, and the state shares if kept."""
    total = np.zeros(len(lanes.order))
    shares = np.empty((len(symbols), len(model.start)), np.float32) if keep else None
    state = None
    for at in lanes.steps():
        ahead = model.start if state is None else state[: len(at)] @ model.move
        joint = ahead * model.emit[symbols[at]]
        scale = joint.sum(axis=1)
        state = joint / scale[:, None]
        total[: len(at)] += np.log10(scale)
        if keep:
            shares[at] = state
    found = np.empty_like(total)
    found[lanes.order] = total
    return found, shares


def expected_counts(symbols: np.ndarray, lengths: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Baum-Welch counts as one matrix: rows for the start, each state's moves, then each symbol."""
    states = len(model.start)
    counts = np.zeros((1 + states + SYMBOLS, states))
    lanes = Lanes(lengths)
    _, ahead = forward(symbols, lanes, model, keep=True)
    behind = np.ones((len(lanes.order), states))
    later = None
    moves = np.zeros((states, states))
    for at in lanes.steps_back():
        if later is not None:
            running = len(later)
            coming = model.emit[symbols[later]] * behind[:running]
            held = ahead[at[:running]]
            joint = (held @ model.move * coming).sum(axis=1)
            moves += held.T @ (coming / joint[:, None])
            message = coming @ model.move.T
            behind[:running] = message / message.sum(axis=1, keepdims=True)
        later = at
        both = ahead[at] * behind[: len(at)]
        ahead[at] = both / both.sum(axis=1, keepdims=True)
    counts[1 : 1 + states] = moves * model.move
    if later is not None:
        counts[0] = ahead[later].sum(axis=0)
    for state in range(states):
        counts[1 + states :, state] = np.bincount(symbols, ahead[:, state], SYMBOLS)
    return counts


def from_counts(counts: np.ndarray) -> HiddenMarkovModel:
    """Probabilities from expected counts. Every symbol keeps a little of each state's shared distribution."""
    states = counts.shape[1]
    start, moves, emit = counts[0] + 1, counts[1 : 1 + states] + 0.1, counts[1 + states :]
    shared = emit.sum(axis=1, keepdims=True) + 0.5
    emit = emit + 2.0 * states * shared / shared.sum()
    return HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _flat(packed: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(p, np.uint16) for p in packed]
    return np.concatenate(parts).astype(np.int64), np.array([len(p) for p in parts], np.int64)


def first_model(packed: pd.Series, states: int = STATES, rounds: int = 12, seed: int = 7) -> HiddenMarkovModel:
    """A model of a few texts, begun from random shares of each text among the states."""
    blank = np.zeros((1 + states + SYMBOLS, states))
    if packed.empty:
        return from_counts(blank)
    symbols, lengths = _flat(packed)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    shares = np.random.default_rng(seed).dirichlet(np.full(states, 0.3), len(lengths))
    blank[1 : 1 + states] = np.eye(states) * len(symbols) / states
    for state in range(states):
        blank[1 + states :, state] = np.bincount(symbols, shares[owner, state], SYMBOLS)
    model = from_counts(blank)
    # Texts are cut into stretches here, so that one long text does not set the number of steps.
    stretches = np.array([min(256, n - at) for n in lengths.tolist() for at in range(0, n, 256)], np.int64)
    for _ in range(rounds):
        model = from_counts(expected_counts(symbols, stretches, model))
    return model


def sweep(training: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One Baum-Welch step over all rows of ``training`` (column ``symbols``)."""
    shared = training.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((1 + states + SYMBOLS, states))
        for batch in batches:
            for part in slices(batch.symbols.str.len().to_numpy(np.int64), 6_000_000):
                total += expected_counts(*_flat(batch.symbols.iloc[part]), shared.value)
        rows = np.flatnonzero(total.any(axis=1))
        yield pd.DataFrame({"row": rows, **{f"s{i}": total[rows, i] for i in range(states)}})

    columns = [f"s{i}" for i in range(states)]
    sums = (
        training.select("symbols")
        .mapInPandas(counted, "row int, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("row")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .toPandas()
    )
    counts = np.zeros((1 + states + SYMBOLS, states))
    counts[sums.row] = sums[columns]
    return from_counts(counts)


def score_texts(docs: DataFrame, training: str, text_column: str = "text", sweeps: int = SWEEPS) -> DataFrame:
    """``docs`` without the text column and with the columns below, learnt from the rows where the SQL condition ``training`` holds.

    * ``n_tokens``: words and one end; ``n_known``: those seen in training
    * ``train_tokens``: number of training tokens
    * ``base_score``: log10 probability by smoothed word frequencies alone
    * ``score``: log10 probability of the whole text by the hidden Markov model

    Null and empty texts consist of their end. A condition that is null counts
    as false. Without training texts all words are unknown and equally likely
    by class. Every row stays, repeated rows too; input columns with one of
    the names above are replaced.
    """
    spark = docs.sparkSession
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    columns = others(docs, *names, text_column)
    training_row = F.coalesce(F.expr(training), F.lit(False)).alias("train")
    marked = docs.select(packed(columns).alias("row"), training_row, F.col(f"`{text_column}`").alias("text"))
    learnt = marked.where("train").select("text")
    counts = stage_table(count_words(learnt), "word-counts")
    vocabulary = build_vocabulary(counts, learnt.count())
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("symbols binary, n_tokens long, weight double, inside double, known long, words array<binary>, times array<long>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [read_text(t, shared.value) for t in texts]
            table = pd.DataFrame(rows, columns=["symbols", "n_tokens", "weight", "inside", "known", "others"])
            table["words"] = [list(o) for o in table.others]
            table["times"] = [list(o.values()) for o in table.others]
            yield table.drop(columns="others")

    texts = marked.select("row", "train", F.monotonically_increasing_id().alias("at"), read("text").alias("r"))
    texts = stage_table(texts.select("row", "train", "at", "r.*"), "symbols")

    model = first_model(bounded_sample(texts.where("train").select("symbols"), FIRST_DOCUMENTS, ["symbols"]).toPandas().symbols)
    for _ in range(sweeps):
        model = sweep(texts.where("train"), model)
    trained = spark.sparkContext.broadcast(model)

    rare = texts.select("at", F.explode(F.arrays_zip("words", "times")).alias("w")).select("at", "w.words", "w.times")
    rare = (
        rare.join(counts, rare["words"] == counts["word"], "left")
        .groupBy("at")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_weight"),
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )

    @F.pandas_udf("double")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            parts = [np.zeros(0)]
            for part in slices(packed.str.len().to_numpy(np.int64), 8_000_000):
                symbols, lengths = _flat(packed.iloc[part])
                parts.append(forward(symbols, Lanes(lengths), trained.value)[0])
            yield pd.Series(np.concatenate(parts))

    scored = texts.select("row", "at", "n_tokens", "weight", "inside", "known", likelihood("symbols").alias("hidden"))
    extra = F.coalesce("rare_weight", F.lit(0.0))
    return scored.join(rare, "at", "left").select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("weight") + extra - F.col("n_tokens") * float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))).alias("base_score"),
        (F.col("hidden") + F.col("inside") + extra).alias("score"),
    )
