"""Sentencepiece ids and texts against the library itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rankscope.llm.byte_pairs import tokenizer_path
from rankscope.llm.sentence_pieces import NONE, SentencePieceCodec, encode_with_pieces, load_encoder

MODEL = tokenizer_path("piece_bpe_32k.model")
TEXTS = [None, "", " ", "  a  b ", "\t\n a\x00b", "▁a ﬁ ｈ", "<s>hi</s><0x41>", "Straße, naïve: 東京 🎉", " " * 3_000, "ä" * 70_000, "=" * 999 + "x", "ab " * 30_000]


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return load_encoder(file.read())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_random_rows_of_pieces_encode_as_in_the_library(encoder, library):
    chance = random.Random(3)
    pieces = [text.replace("▁", " ") for text in encoder.text.values()]
    texts = ["".join(chance.choices(pieces, k=chance.randint(1, 9))) for _ in range(3_000)]
    texts += ["".join(chance.choices("aeinrst  \n=-0ｈ", k=chance.randint(1, 40))) for _ in range(2_000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text


def test_pieces_stay_apart_exactly_if_merging_their_text_keeps_them(encoder):
    chance = random.Random(4)
    ids = list(encoder.text)
    for left, right in zip(chance.choices(ids, k=2_000), chance.choices(ids, k=2_000)):
        alone = encoder._cover(encoder._longest_matches(encoder.text[left] + encoder.text[right]), 0, encoder.length[left] + encoder.length[right])
        assert encoder.stay_apart(left, right) == (alone == [left, right])
    assert all(encoder.stay_apart(NONE, piece) for piece in ids[:500])


def test_rows_round_trip_and_keep_their_columns(spark, library):
    rows = [(i, text, "kept", "also kept") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, found string, `row` string")
    found = encode_with_pieces(docs, MODEL)
    assert found.columns == [*docs.columns, "token_ids", "n_tokens", "decoded"]
    result = found.collect()
    assert len(result) == len(TEXTS) + 4
    for r in result:
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
        assert (r["n_tokens"], r["decoded"], r["found"], r["row"]) == (len(ids), library.decode(ids), "kept", "also kept")
    assert encode_with_pieces(docs.limit(0), MODEL).count() == 0


def test_ids_decode_on_their_own(spark):
    ids = encode_with_pieces(spark.createDataFrame([("two words",), (None,)], "text string"), MODEL)
    decoded = ids.select(SentencePieceCodec(spark, MODEL).decode(F.when(F.col("text").isNotNull(), F.col("token_ids"))).alias("d"))
    assert {r["d"] for r in decoded.collect()} == {"two words", None}
