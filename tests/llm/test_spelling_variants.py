"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random

from rankscope.llm.spelling_variants import TIMES, Acceptor, group_spelling_variants, one_edit_pairs, word_counts


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def random_words(chance, letters, least, most, number):
    return sorted({"".join(chance.choices(letters, k=chance.randint(least, most))) for _ in range(number)})


def test_composition_accepts_exactly_the_pairs_one_edit_apart():
    chance = random.Random(6)
    for _ in range(150):
        words = random_words(chance, "abc", 0, 6, chance.randint(1, 60))
        left, right = one_edit_pairs(words)
        wanted = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit_apart(a, b)}
        found = [tuple(sorted(pair)) for pair in zip(left.tolist(), right.tolist())]
        assert len(found) == len(wanted) and set(found) == wanted


def test_acceptor_shares_states_of_words_that_end_alike():
    assert len(Acceptor(sorted(a + b + "ing" for a in "abcdef" for b in "ghijkl")).moves) == 6


def test_forms_and_roots_match_brute_force(spark):
    chance = random.Random(7)
    words = random_words(chance, "abé", 6, 9, 500) + ["z" * 4_000, "z" * 4_001]
    counts = {word: chance.choice([5, 5, 6, 7, 30, 40, 200, 1_000, 6_000]) for word in words}
    near = {a: [b for b in words if a != b and abs(len(a) - len(b)) < 2 and one_edit_apart(a, b)] for a in words}
    best = {a: min(bs, key=lambda b: (-counts[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if counts[b] >= TIMES * counts[a]}
    wanted = set()
    for word in words:
        root = word
        while root in form:
            root = form[root]
        wanted.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    rows = spark.createDataFrame([(w, n, "other") for w, n in counts.items()], "word string, n long, root string")
    assert {tuple(r) for r in group_spelling_variants(rows).collect()} == wanted
    assert group_spelling_variants(rows.limit(0)).count() == 0


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Größe größe GRößE, short", "ÉCOLES écoles " + "x " * 50_000 + "größe", "größe größe", "größe größe"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in word_counts(docs, letters=5, count=2).collect()} == {("größe", 8)}
    assert {tuple(r) for r in word_counts(docs, letters=6, count=1).collect()} == {("Écoles", 1), ("écoles", 1)}
