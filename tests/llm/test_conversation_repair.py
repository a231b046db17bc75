"""Conversation repair against trying every edit. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

from rankscope.llm.conversation_repair import CUT_OFF, DELETE, FOLLOWING, GONE, INSERT, RE_ROLE, SOUND_ENDS, cheapest_edits, repair, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def best_edits(turns):
    """The cheapest edits by keeping, for every role that can stand last, the best list of edits so far."""

    def with_inserts(lists):
        for _ in range(3):
            for role, (cost, audit) in list(lists.items()):
                for following in set(FOLLOWING[role]) & set("ua"):
                    lists[following] = min(lists.get(following, (999_999, "")), (cost + INSERT, audit + "I"))
        return lists

    lists = with_inserts({"": (0, "")})
    for turn in turns:
        longer = {}
        for role, (cost, audit) in lists.items():
            options = [(role, DELETE, "D")]
            if turn != GONE:
                extra = CUT_OFF if turn.isupper() else 0
                options += [(f, extra, "K") for f in FOLLOWING[role] if f == turn.lower()]
                options += [(f, extra + RE_ROLE, "R") for f in FOLLOWING[role] if f != turn.lower() and f in "ua"]
            for following, price, letter in options:
                longer[following] = min(longer.get(following, (999_999, "")), (cost + price, audit + letter))
        lists = with_inserts(longer)
    return min(lists[role] for role in SOUND_ENDS if role in lists)


def test_search_finds_the_cheapest_and_smallest_edits():
    for length in range(5):
        for turns in itertools.product("suaoSUA-", repeat=length):
            assert cheapest_edits("".join(turns), "", SOUND_ENDS)[:2] == best_edits(turns)


def test_long_conversations_are_repaired_as_well_in_blocks():
    chance = random.Random(5)
    for _ in range(60):
        turns = "".join(chance.choices("ssuuuuuuaaaaaaoSUA--", k=chance.randint(9, 60)))
        assert repair(turns) == best_edits(turns)
    assert repair("ua" * 40_000 + "u" + "ua" * 40_000)[0] == DELETE


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame(
        [
            (1, 1, "user", "Hello.", None),
            (1, 2, "assistant", "Hi!", "x"),
            (1, 2, "assistant", "Hi!", "x"),
            (1, 5, "user", "Cut off", None),
            (2, None, None, None, None),
            (2, None, "user", "Sure?", None),
            (2, 3, "user", "Yes. ", None),
            (3, 0, "tool", " ", None),
            (None, 7, "system", "Be kind.", None),
        ],
        SCHEMA,
    )
    report = {r["conv_id"]: tuple(r)[1:8] for r in report_repairs(turns).collect()}
    assert report == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"),
        2: (0, 1, 0, 0, 2, 3, "DKR"),
        3: (0, 0, 0, 1, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = sorted(tuple(r) for r in repair_conversations(turns).collect())
    assert repaired == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (2, 0, "user", "Sure?"), (2, 1, "assistant", "Yes. ")]
    digest = {r["conv_id"]: r["repaired_sha256"] for r in report_repairs(turns).collect()}
    assert digest[2] == hashlib.sha256(b"user:Sure?\nassistant:Yes. ").hexdigest()
    assert digest[3] == hashlib.sha256(b"").hexdigest()
    assert report_repairs(turns.limit(0)).count() == repair_conversations(turns.limit(0)).count() == 0


def test_one_very_long_conversation_with_long_texts(spark):
    turns = spark.range(6_000).selectExpr(
        "'only' as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, repeat(' word', 2000), '.') as text"
    )
    only = report_repairs(turns).first()
    assert (only["conv_id"], only["cost"], only["audit"]) == ("only", 0, "K" * 6_000)
