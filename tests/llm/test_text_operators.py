"""Text operators on small made-up rows: nulls, empty and long texts, repeats, clashing columns."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, drop_repeated_lines
from rankscope.llm.byte_pairs import SPLIT_PATTERN, encode_documents, load_encoding, portions, safe_chunks, tokenizer_path
from rankscope.llm.hidden_markov import frequent_words, score_texts, words_of
from rankscope.llm.language_id import identify_languages, language_samples
from rankscope.llm.line_dedup import dedup_lines
from rankscope.llm.mixing import Node, leaf_budgets, mix_sources, share_out
from rankscope.llm.ngram_join import join_similar_texts, likely_rows, prefix_depth
from rankscope.llm.sampling import bounded_sample
from rankscope.llm.token_counts import count_tokens
from rankscope.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, word string, mark int"
ODD_TEXTS = [None, "", "   ", "\n\n", "a", "It's  12 dogs,\n don't!  ", "<|endoftext|> x", "ä" * 70_000, " " * 120_000 + "x", "ab " * 30_000]


def docs(spark, texts):
    """Rows with null columns and with column names that operators also use inside."""
    return spark.createDataFrame([(i, t, None, None, None, "w", 1) for i, t in enumerate(texts)], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_every_operator_takes_an_empty_table(spark):
    none = docs(spark, [])
    encoded = encode_documents(none, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    counted = count_tokens(none, tokenizer_path("byte_bpe_50k.json"))
    toxic = score_toxicity(none, fit_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))))
    mixed = mix_sources(none, {"lang": F.col("lang")}, {})
    results = [dedup_lines(none), join_similar_texts(none), score_texts(none, "true"), identify_languages(none, none), encoded, counted, toxic, mixed]
    assert [r.count() for r in results] == [0] * len(results)


def brute_dedup(texts):
    seen, out = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for at in range(len(full) - 2):
            window = tuple(lines[i].strip(" ") for i in full[at : at + 3])
            if window in seen:
                gone |= set(range(full[at], full[at + 2] + 1))
            seen.add(window)
        out.append(text if not gone else "\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def test_line_dedup_matches_brute_force(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\nc\nd\ny", "a\nb", None, "", "a\nb\nc", "r\nr\nr\nr\nr", "\n\n\n\n", "x\na\nb\nq\nc\nd"]
    chance = np.random.default_rng(1)
    texts += ["\n".join(chance.choice(list("abcd "), chance.integers(1, 30))) for _ in range(60)]
    found = dedup_lines(docs(spark, texts))
    assert found.columns == [*docs(spark, []).columns, "lines_removed"]
    assert [t for _, t in sorted(by_id(found, "text").items())] == brute_dedup(texts)


def test_repeated_rows_are_one_document(spark):
    twice = docs(spark, ["a\nb\nc"]).union(docs(spark, ["a\nb\nc"]))
    assert [r["text"] for r in dedup_lines(twice).collect()] == ["a\nb\nc"] * 2


def test_rows_stored_twice_leave_the_near_duplicate_stage_once(spark):
    once = docs(spark, ["a b c d e f", "a b c d e f", "other words", None])
    twice = once.union(once).withColumn("lang", F.lit("aa"))
    kept = drop_near_duplicates(spark, drop_repeated_lines(spark, twice, ""), "")
    assert kept.columns == once.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


def test_byte_pair_ids_equal_the_library_and_decode_exactly(spark):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoding: tiktoken.Encoding = load_encoding(file.read(), SPLIT_PATTERN)
    found = by_id(encode_documents(docs(spark, ODD_TEXTS), path), "token_ids", "decoded", "n_tokens")
    for i, text in enumerate(ODD_TEXTS):
        ids = encoding.encode_ordinary(text or "")
        packed, decoded, count = found[i]
        assert np.frombuffer(packed, "<u4").tolist() == ids and count == len(ids)
        assert bytes(decoded) == (text or "").encode()


def test_a_batch_of_long_texts_is_encoded_in_portions(spark):
    texts = pd.Series(["a" * 6, None, "", "b" * 20, "c", "d"])
    found = list(portions(texts, 10))
    assert [list(part) for part in found] == [["a" * 6, None, ""], ["b" * 20], ["c", "d"]]
    long = [f"{i} " * 200_000 for i in range(12)]
    encoded = encode_documents(docs(spark, long).coalesce(1), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert {i: bytes(d).decode() for i, d in by_id(encoded, "decoded").items()} == dict(enumerate(long))


def test_chunks_join_to_the_text():
    text = "word  \n next " * 900
    assert "".join(safe_chunks(text, 100)) == text and len(list(safe_chunks(text, 100))) > 50


def test_token_counts_equal_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = by_id(count_tokens(docs(spark, ODD_TEXTS), path), "n_tokens", "n_bytes")
    for i, text in enumerate(ODD_TEXTS):
        assert found[i] == (len(library.encode(text or "", add_special_tokens=False).ids), len((text or "").encode()))


def jaccard(a, b):
    one, two = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in (a, b))
    return len(one & two) / len(one | two) if one and two else 0.0


def test_ngram_join_matches_brute_force(spark):
    chance = np.random.default_rng(2)
    base = [" ".join(f"w{n}" for n in chance.integers(0, 900, 120)) for _ in range(12)]
    texts = [*base, base[0], base[0], None, "", "  ", "short text", "Short  text"]
    for text in base[:6]:
        for edits in (1, 3, 9):
            words = text.split()
            for at in chance.integers(0, 120, edits):
                words[at] = "changed"
            texts.append(" ".join(words))
    linked = np.array([[i != j and jaccard(a, b) >= 0.8 for j, b in enumerate(texts)] for i, a in enumerate(texts)])
    reach = np.eye(len(texts), dtype=bool) | linked
    for _ in texts:
        reach = reach @ reach
    found = by_id(join_similar_texts(docs(spark, texts)), "n_links", "class_id", "kept")
    for i in range(len(texts)):
        first = int(np.flatnonzero(reach[i])[0])
        assert found[i] == (linked[i].sum(), first, first == i)


def test_rows_without_a_partner_mostly_go_before_the_join(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 100 = 0")
    kept = {r["id"] for r in likely_rows(rows, wanted, "key").collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 300
    assert likely_rows(rows, wanted.limit(0), "key").count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_depth(0.8, 0.5) > prefix_depth(0.8, 0.99)
    assert 1 - (1 - 0.8 ** prefix_depth(0.8, 0.99)) ** 12 >= 0.99


def test_shortages_go_to_siblings_before_ancestors():
    web = Node(100, 1, {"en": Node(10, 1), "de": Node(90, 1)})
    root = Node(300, 1, {"web": web, "books": Node(200, 1)})
    assert leaf_budgets(100, root) == {("web", "en"): 10, ("web", "de"): 40, ("books",): 50}
    assert share_out(250, root.children) == {"web": 100, "books": 150}


def test_mix_meets_the_budget_of_each_leaf(spark):
    rows = [(i, "one two three", "en" if i % 4 else None, "s", 1, "w", 1) for i in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), {"lang": F.col("lang")}, {("en",): 1.0, (None,): 3.0}, budget=600)
    counts = Counter((r["lang"], r["epoch"]) for r in mixed.collect())
    # 450 words of 300 in the first leaf, in one whole epoch and half of another; 150 of 900 in the second.
    assert counts == {(None, 0): 100, (None, 1): 50, ("en", 0): 50}


def test_language_is_found_on_held_out_texts(spark):
    words = {"aa": "kalo milu tarek sonda", "bb": "xuvi zhorn pflug grimt"}
    chance = np.random.default_rng(3)
    rows = [(i, " ".join(chance.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    learnt = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = docs(spark, [None, "12 !?", "milu sonda kalo", "pflug XUVI grimt " * 3_000])
    found = by_id(identify_languages(odd, learnt), "lang_pred", "score")
    assert [found[i][0] for i in range(4)] == ["und", "und", "aa", "bb"]
    assert found[0][1] == 0 and all(0 <= score <= 1 for _, score in found.values())


def test_samples_hold_many_texts_where_one_is_copied_often(spark):
    copied = F.when(F.col("id") < 100_000, "copied words").otherwise(F.concat(F.lit("text"), F.col("id").cast("string")))
    rows = spark.range(100_300).select(F.col("id").alias("doc_id"), copied.alias("text"), F.lit("aa").alias("lang"))
    assert bounded_sample(rows, 100, ["text"]).distinct().count() == 100
    assert len(set(language_samples(rows)["aa"].split())) > 200
    learnt = labelled_texts(rows, rows.select("doc_id", F.lit(1).alias("toxic")), 100, 100)
    assert learnt.distinct().count() == learnt.count() == 100


def test_toxic_words_are_tagged_with_their_offsets(spark):
    chance = np.random.default_rng(4)
    plain = [f"plain{n}" for n in range(200)]
    rows = []
    for i in range(200):  # made-up texts in which one made-up word marks the toxic ones
        words = [*chance.choice(plain, 20)]
        if i % 4 == 0:
            words.insert(int(chance.integers(0, 20)), "grobble")
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(None, "grobble", 0), (200, None, 1), (201, "grobble", None), (202, "grobble", 7)]  # teach nothing
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = by_id(score_toxicity(docs(spark, [None, "", "plain1 Grobble plain2", "plain3 " * 20_000]), model), "score", "toxic_spans")
    assert found[2][0] >= 0.5 and [tuple(s) for s in found[2][1]] == [(7, 14)]
    assert all(found[i][0] < 0.5 and found[i][1] == [] for i in (0, 1, 3))


def test_toxic_words_of_a_small_topic_are_learnt(spark):
    chance = np.random.default_rng(6)
    rows = []
    for i in range(9_900):  # made-up texts: one made-up word marks most toxic ones, another marks 6 of 900
        words = [f"{n}plain" for n in chance.integers(10_000, 15_000, 12)]
        if i < 900:
            words.insert(int(chance.integers(0, 12)), "zwackel" if i < 6 else "grobble")
        rows.append((i, " ".join(words), int(i < 900)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = by_id(score_toxicity(docs(spark, ["plain1 zwackel plain2", "plain1 plain2"]), model), "score")
    assert found[0] >= 0.5 > found[1]


def test_language_model_scores(spark):
    chance = np.random.default_rng(5)
    topics = [[f"{t}{n}" for n in range(30)] for t in ("red", "blue")]
    texts = [" ".join(chance.choice(topics[i % 2], 40)) for i in range(200)] + [None, "", "never SEEN red1"]
    found = by_id(score_texts(docs(spark, texts), "doc_id < 150"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    counts = Counter(w for t in texts[:150] for w in [*words_of(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*words_of(text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert found[i][:3] == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i][3] == pytest.approx(base)
    held_out = range(150, 200)
    assert sum(found[i][4] for i in held_out) > sum(found[i][3] for i in held_out)


def test_other_columns_come_back_whatever_their_names(spark):
    names = ["row", "found", "key_a", "spans", "clean", "level0", "epochs", "print", "size", "text", "at", "train", "id", "mark", "words"]
    texts = ["a b c d e f", "x\ny\nz", None, "x\ny\nz\nw"]
    columns = ["doc_id long", "body string", *(f"`{n}` string" for n in names)]
    table = spark.createDataFrame([(i, t, *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)], ", ".join(columns))
    learnt = spark.createDataFrame([(0, "ab ba", "aa", 1), (1, "cd dc", "bb", 0)], "doc_id long, text string, lang string, toxic int")
    results = [
        dedup_lines(table, text_column="body"),
        encode_documents(table, tokenizer_path("byte_bpe_multi_50k.tiktoken"), text_column="body"),
        count_tokens(table, tokenizer_path("byte_bpe_50k.json"), text_column="body"),
        score_toxicity(table, fit_toxicity(learnt, learnt), text_column="body"),
        join_similar_texts(table, text_column="body"),
        mix_sources(table, {"lang": F.lit("aa")}, {}, epochs=1, text_column="body"),
        identify_languages(table, learnt, text_column="body"),
        score_texts(table, "doc_id < 2", text_column="body"),
    ]
    for result in results:
        assert sorted(tuple(r[n] for n in names) for r in result.collect()) == [tuple(f"{n}{i}" for n in names) for i in range(4)]
    assert [by_id(result, "body") for result in results[1:7]] == [dict(enumerate(texts))] * 6


def test_line_ends_of_two_characters_make_no_difference(spark):
    assert by_id(dedup_lines(docs(spark, ["a\nb\nc", "a\r\nb\r\nc\r\nd"])), "text") == {0: "a\nb\nc", 1: "d"}


def test_frequent_words_are_few_and_the_most_frequent(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), 1 + i // 3) for i in range(30)], "word binary, count long")
    assert frequent_words(counts, 7)["count"].tolist() == [10] * 3 + [9] * 3
    assert len(frequent_words(counts, 2)) == 0 and len(frequent_words(counts, 30)) == 30
