"""Language models over many scripts, and phrase counts against a plain search."""

from __future__ import annotations

import pickle
import random

import numpy as np

from rankscope.llm.language_id import count_phrases, identify_languages, predict, suffix_automaton, train
from rankscope.llm.sequences import Lanes

WORDS = {
    "en": "the of and water house bread morning because through letter never street winter",
    "de": "der und wasser haus brot morgen weil durch brief niemals straße winter größe",
    "ru": "и вода дом хлеб утро потому через письмо никогда улица зима объём ещё",
    "el": "και νερό σπίτι ψωμί πρωί επειδή μέσα γράμμα ποτέ δρόμος χειμώνας ήλιος",
    "zh": "我们 喝水 房子 面包 早上 因为 通过 信件 从不 街道 冬天 学习 汉语",
    "ja": "わたし みず 家 パン 朝 だから とおり てがみ けっして 道 冬 学ぶ 日本語",
    "ko": "우리는 물을 집에서 빵과 아침에 때문에 통해서 편지를 결코 거리와 겨울에 한국어",
    "ar": "نحن الماء البيت الخبز الصباح لأن خلال رسالة أبدا شارع الشتاء العربية",
}


def sentences(chance, language, number):
    return [" ".join(chance.choices(WORDS[language].split(), k=8)).capitalize() + "." for _ in range(number)]


def test_eight_scripts_are_told_apart(spark):
    chance = random.Random(9)
    labelled = [(text, language) for language in WORDS for text in sentences(chance, language, 30)]
    held_out = [(text, language) for language in WORDS for text in sentences(chance, language, 10)]
    docs = spark.createDataFrame(held_out + [("東京 1999", None), ("12 !", None)], "text string, truth string")
    found = identify_languages(docs, spark.createDataFrame(labelled, "text string, lang string")).collect()
    assert all(r["lang_pred"] == r["truth"] and r["score"] > 0.1 for r in found if r["truth"])
    assert [r["lang_pred"] for r in found if not r["truth"]][-1] == "und"


def test_phrases_are_the_longest_known_ones():
    chance = random.Random(10)

    def symbols(text):
        return np.array([ord(c) - ord("a") for c in text], np.int64)

    known = "".join(chance.choices("abcd", k=300))
    automaton = suffix_automaton(symbols(known), 5)
    for _ in range(100):
        text = "".join(chance.choices("abcde", [9, 9, 9, 9, 1], k=60))
        phrases, phrase = 0, None
        for letter in text:
            if phrase is not None and phrase + letter in known:
                phrase += letter
            else:  # a letter that is unknown is a phrase of its own
                phrases, phrase = phrases + 1, letter if letter in known else None
        assert count_phrases(symbols(text), Lanes(np.array([60])), automaton)[0] == phrases


def test_a_model_of_many_languages_stays_small():
    chance = random.Random(11)
    letters = [chr(c) for c in range(0x4E00, 0x5A00)]
    samples = {f"l{i}": "".join(chance.choices(letters[i * 20 :], k=32_000)) for i in range(3)}
    model = train(samples)
    assert len(pickle.dumps(model.automata)) < 3 * 1_300_000
    assert predict([samples["l1"][500:600]], model)[0] == ["l1"]
