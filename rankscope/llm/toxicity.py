"""Find toxic words in texts with a linear-chain conditional random field.

Documents are labelled as a whole. Word counts over a large sample of labelled
documents turn that into word evidence: how much more often a word stands in toxic
documents than in others. In a toxic document the words with strong evidence
are the labelled toxic tokens; all other tokens are labelled clean.

The field has two labels per token. Its features are the token's evidence
level and those of its neighbours, and a weight for each pair of adjacent
labels, so a weak word among toxic ones counts for more. Forward-backward
marginals give each token's probability of being toxic. The document's score
follows from the sum of these and their maximum.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.columns import with_results
from rankscope.llm.sampling import bounded_sample
from rankscope.llm.sequences import Lanes, slices
from rankscope.sources.staging import stage_table

WORD = re.compile(r"\w+")
# Log-odds from which a word belongs to evidence level 1, 2, ...; below the first it is level 0.
LEVELS = [1.5, 2.5, 3.5, 4.5]
TOXIC_LEVEL = 2
# A word that is not in the lexicon itself takes the evidence of its first letters.
STEM = 5
LEAST_TEXTS = 4
DOUBTFUL = 0.05
# Labelled documents to learn from: for the evidence of words, and among them for the weights of the field.
# With ten clean texts for each toxic one, a few toxic texts are enough to show that a rare word is toxic.
TOXIC_DOCUMENTS = 20_000
CLEAN_DOCUMENTS = 200_000
FIELD_DOCUMENTS = 1_000
# Labels depend on each other within stretches of this many tokens, so that a long text takes no more steps than a short one.
STRETCH = 200
FEATURES = (len(LEVELS) + 1) * 3
SPANS = "array<struct<start:int,end:int>>"


@dataclass
class ToxicityModel:
    """``levels``: word to evidence level. ``emission``: a weight per feature for the toxic label.

    ``transition[a, b]``: weight of label b after label a. ``document``: bias and
    weights that turn a document's marginals into its score.
    """

    levels: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray
    document: np.ndarray


def stem_of(word: str) -> str:
    """The key under which words with the same first letters share their evidence."""
    return word[:STEM] + "*"


def token_levels(text: str, levels: dict[str, int]) -> list[int]:
    """Evidence level of each word of a text."""
    known = levels.get
    return [known(w) or known(w[:STEM] + "*", 0) for w in WORD.findall(text.lower())]


def word_evidence(labelled: DataFrame) -> DataFrame:
    """(word, log_odds), the latter a cautious estimate, of the words that stand in several toxic texts of ``labelled`` (``text``, ``toxic``).

    Toxic texts whose two smallest word fingerprints are equal, as near copies'
    mostly are, count as one, so that a much copied document does not make all
    its words suspicious. Counts are gathered per batch before the shuffle.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[tuple[str, int]] = Counter()
            for text, toxic in zip(batch.text, batch.toxic):
                words = set(WORD.findall(text.lower()))
                words |= {stem_of(w) for w in words}
                if not toxic:
                    found.update((w, -1) for w in words)
                    found["", -1] += 1
                    continue
                # A word's own hash has no part in it, so that a word in many texts doesn't make them look like copies.
                least = heapq.nsmallest(3, ((zlib.crc32(w.encode("utf-8", "surrogatepass")), w) for w in words))
                origin = sum(h for h, _ in least[:2])
                found.update((w, origin) for w in words)
                for _, word in least[:2]:
                    found[word, origin] -= 1
                    found[word, sum(h for h, w in least if w != word)] += 1
                found["", origin] += 1
            yield pd.DataFrame([(w, o, n) for (w, o), n in found.items() if n], columns=["word", "origin", "texts"])

    toxic = F.col("origin") >= 0
    counts = (
        labelled.mapInPandas(counted, "word string, origin long, texts long")
        .groupBy("word", "origin")
        .agg(F.sum("texts").alias("texts"))
        .groupBy("word")
        .agg(F.count(F.when(toxic, 1)).alias("in_toxic"), F.coalesce(F.sum(F.when(~toxic, F.col("texts"))), F.lit(0)).alias("in_clean"))
    )
    # The empty word stands in every text, so its counts are the totals.
    counts = stage_table(counts.where("in_toxic > 1 or word = ''"), "word-evidence")
    totals = counts.where("word = ''").toPandas()
    toxic_texts, clean_texts = int(totals.in_toxic.sum()), int(totals.in_clean.sum())
    toxic, clean = F.col("in_toxic") + 0.5, F.col("in_clean") + 0.5
    odds = F.log(toxic / (toxic_texts + 1.0)) - F.log(clean / (clean_texts + 1.0))
    # The lower end of an 80 % interval: few texts give little evidence.
    certain = odds - 1.28 * F.sqrt(1 / toxic + 1 / clean)
    return counts.where((F.col("word") != "") & (F.col("in_toxic") >= LEAST_TEXTS)).select("word", certain.alias("log_odds"))


def features(levels: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Three feature numbers per token: its own evidence level, the previous token's and the next one's."""
    starts = np.cumsum(lengths) - lengths
    full = lengths > 0
    before, after = np.roll(levels, 1), np.roll(levels, -1)
    before[starts[full]] = 0
    after[(starts + lengths - 1)[full]] = 0
    width = len(LEVELS) + 1
    return [levels, before + width, after + 2 * width]


def cut(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the stretches that sequences of the given lengths fall into."""
    return np.array([min(STRETCH, n - at) for n in lengths.tolist() for at in range(0, n, STRETCH)], np.int64)


def marginals(score: np.ndarray, lanes: Lanes, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of being toxic, and expected counts of adjacent label pairs.

    ``score`` is the toxic label's emission weight per token. Messages are
    scaled at each step, so long texts neither overflow nor vanish.
    """
    emission, move = np.exp(np.clip(score, -30, 30)), np.exp(transition)
    ahead, behind = np.empty_like(emission), np.ones_like(emission)
    state = None
    for at in lanes.steps():
        if state is None:
            toxic, clean = emission[at], np.ones(len(at))
        else:
            held = state[: len(at)]
            toxic = emission[at] * ((1 - held) * move[0, 1] + held * move[1, 1])
            clean = (1 - held) * move[0, 0] + held * move[1, 0]
        state = toxic / (toxic + clean)
        ahead[at] = state
    # behind holds the backward message's toxic share, after the token.
    pairs, following, where = np.zeros((2, 2)), None, None
    behind[:] = 0.5
    for at in lanes.steps_back():
        if following is not None:
            kept = at[: len(where)]
            toxic_next, clean_next = emission[where] * following, 1 - following
            if_toxic = move[1, 1] * toxic_next + move[1, 0] * clean_next
            if_clean = move[0, 1] * toxic_next + move[0, 0] * clean_next
            behind[kept] = if_toxic / (if_toxic + if_clean)
            held = ahead[kept]
            joint = np.stack(
                [
                    (1 - held) * move[0, 0] * clean_next, (1 - held) * move[0, 1] * toxic_next,
                    held * move[1, 0] * clean_next, held * move[1, 1] * toxic_next,
                ]
            )
            pairs += (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        following, where = behind[at], at
    both = ahead * behind
    return both / (both + (1 - ahead) * (1 - behind)), pairs


def summaries(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: 1, log of one plus the expected number of toxic tokens, and the largest marginal.

    Marginals under ``DOUBTFUL`` are left out of the number: thousands of plain words would add up otherwise.
    """
    toxic = np.where(toxic >= DOUBTFUL, toxic, 0.0)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    largest = np.zeros(len(lengths))
    full = lengths > 0
    if full.any():
        largest[full] = np.maximum.reduceat(toxic, (np.cumsum(lengths) - lengths)[full])
    return np.stack([np.ones(len(lengths)), np.log1p(np.bincount(owner, toxic, len(lengths))), largest], axis=1)


def train(levels: dict[str, int], texts: list[str], labels: np.ndarray, rounds: int = 60) -> ToxicityModel:
    """Fit the field to the tokens of labelled texts, then the document score to the labels."""
    tokens = [token_levels(t, levels) for t in texts]
    lengths = np.array([len(t) for t in tokens], np.int64)
    flat = np.array([level for t in tokens for level in t], np.int64)
    truth = (flat >= TOXIC_LEVEL) & np.repeat(labels.astype(bool), lengths)
    stretches = cut(lengths)
    parts, lanes = features(flat, lengths), Lanes(stretches)
    follows = np.ones(len(flat), bool)
    follows[np.cumsum(stretches) - stretches] = False
    pair_truth = np.zeros((2, 2))
    np.add.at(pair_truth, (truth[:-1][follows[1:]].astype(int), truth[1:][follows[1:]].astype(int)), 1)
    wanted = sum(np.bincount(part, truth, FEATURES) for part in parts)
    seen = sum(np.bincount(part, minlength=FEATURES) for part in parts)
    emission, transition = np.zeros(FEATURES), np.zeros((2, 2))
    # Each weight's step is scaled by how often its feature occurs.
    for _ in range(rounds):
        toxic, pairs = marginals(sum(emission[part] for part in parts), lanes, transition)
        found = sum(np.bincount(part, toxic, FEATURES) for part in parts)
        emission = np.clip(emission + 0.7 * (wanted - found - 0.01 * emission) / (0.25 * seen + 1), -12, 12)
        transition = np.clip(transition + 0.7 * (pair_truth - pairs - 0.01 * transition) / (pairs + pair_truth + 1), -6, 6)
    toxic, _ = marginals(sum(emission[part] for part in parts), lanes, transition)
    seen_documents = summaries(toxic, lengths)
    weights = np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression
        chance = 1 / (1 + np.exp(-seen_documents @ weights))
        slope = seen_documents.T @ (labels - chance) - 0.1 * weights
        curve = (seen_documents * (chance * (1 - chance))[:, None]).T @ seen_documents + 0.1 * np.eye(3)
        weights = weights + np.linalg.solve(curve, slope)
    return ToxicityModel(levels, emission, transition, weights)


def tag(texts: list[str], model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score of each text, and the character offsets of its toxic stretches."""
    tokens = [token_levels(t, model.levels) for t in texts]
    lengths = np.array([len(t) for t in tokens], np.int64)
    flat = np.fromiter((level for t in tokens for level in t), np.uint8, int(lengths.sum()))
    toxic, _ = marginals(sum(model.emission[part] for part in features(flat, lengths)), Lanes(cut(lengths)), model.transition)
    scores = 1 / (1 + np.exp(-np.clip(summaries(toxic, lengths) @ model.document, -30, 30)))
    ends = np.cumsum(lengths)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for document in np.unique(np.searchsorted(ends, np.flatnonzero(toxic >= 0.5), side="right")):
        hits = toxic[ends[document] - lengths[document] : ends[document]] >= 0.5
        found = spans[document]
        after_hit = False
        for word, hit in zip(WORD.finditer(texts[document]), hits):
            if hit and after_hit:
                found[-1] = (found[-1][0], word.end())
            elif hit:
                found.append(word.span())
            after_hit = hit
    return scores, spans


def labelled_texts(docs: DataFrame, labels: DataFrame, most_toxic: int, most_clean: int, key: str = "doc_id") -> DataFrame:
    """(``text``, ``toxic``) of at most ``most_toxic`` toxic and ``most_clean`` clean labelled rows.

    Copies of a text count once. The rows are chosen by fingerprints of their
    texts, so the texts are never shuffled: the chosen keys are few enough to be
    sent to wherever the texts are read.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1)).select(key, F.col("toxic").cast("int").alias("toxic"))
    texts = docs.where("text is not null").select(key, "text")
    marked = stage_table(texts.select(key, F.xxhash64("text").alias("mark")).join(usable, key), "labelled-marks")
    toxic, clean = (bounded_sample(marked.where(F.col("toxic") == label), most, ["mark"]).drop("mark") for label, most in ((1, most_toxic), (0, most_clean)))
    return stage_table(texts.join(F.broadcast(toxic.unionByName(clean)), key).select("text", "toxic"), "labelled-texts")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_toxic: int = TOXIC_DOCUMENTS,
    most_clean: int = CLEAN_DOCUMENTS,
    field_documents: int = FIELD_DOCUMENTS,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks; rows with a null teach nothing.

    Word evidence comes from at most ``most_toxic`` toxic and ``most_clean`` clean
    texts, the field's few weights from at most ``field_documents`` of these. The lexicon keeps
    every word of these texts with enough evidence.
    """
    usable = labelled_texts(docs, labels, most_toxic, most_clean)
    evidence = word_evidence(usable).where(F.col("log_odds") >= LEVELS[0]).toPandas()
    levels = dict(zip(evidence.word, np.searchsorted(LEVELS, evidence.log_odds, side="right").tolist()))
    halves = [bounded_sample(usable.where(F.col("toxic") == label), field_documents // 2, ["text"]).toPandas() for label in (0, 1)]
    sample = pd.concat(halves, ignore_index=True)
    return train(levels, sample.text.tolist(), sample.toxic.to_numpy(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``toxic_spans`` (character offsets).

    Null and empty texts get the score of a text without toxic words, and no
    spans. Every row stays; input columns with one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"score double, spans {SPANS}")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            filled = texts.fillna("")
            parts = [pd.DataFrame({"score": pd.Series(dtype=float), "spans": pd.Series(dtype=object)})]
            for part in slices(filled.str.len().to_numpy(np.int64) + 1, 8_000_000):
                scores, spans = tag(filled.iloc[part].tolist(), shared.value)
                parts.append(pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    return with_results(
        docs, scored(F.col(f"`{text_column}`")), lambda found: {"score": found["score"], "toxic_spans": found["spans"]}
    )
