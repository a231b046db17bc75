"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns can be kept (K), given the other role (R),
deleted (D), or inserted without text (I). Blank turns and repeats of an earlier turn
must go; a cut-off turn that stays costs extra.

The edits come from a depth-first branch-and-bound search. Its stack holds
partial edit lists, cheapest on top. A partial list is dropped if its cost and
the least that the remaining turns can cost reach the best complete list so
far, or if the same turn and role were reached by a better one before. Lists
of equal cost are ordered by their letters, so the result is unique. Long
conversations are searched in blocks, from every role to every role, and the
best chain of blocks is kept; memory per turn is one letter.

Turns are sorted by Spark and stream through Python; the texts of the current
conversation wait on disk if they are long.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
RE_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLOCK = 8
SPOOLED = 16 << 20
CACHED_BLOCKS = 1 << 16

# Which role may follow which, by initials; "" stands before the first turn.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# A turn as the search sees it: its role's initial, upper case if it is cut off; GONE if it must be deleted.
OTHER, GONE = "o", "-"


def turn_code(role: str, fault: str | None) -> str:
    """One letter for all that the search needs to know of a turn."""
    if fault in ("blank", "duplicate"):
        return GONE
    initial = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    return initial.upper() if fault == "truncated" else initial


def edits_of(turn: str, role: str) -> Iterator[tuple[int, str, int, str]]:
    """Edits at a turn after ``role``: cost, letter, turns consumed, and the role that then stands last."""
    yield DELETE, "D", 1, role
    extra = CUT_OFF if turn.isupper() else 0
    for following in FOLLOWING[role]:
        if turn != GONE and turn.lower() == following:
            yield extra, "K", 1, following
        elif turn != GONE and following in ROLES:
            yield RE_ROLE + extra, "R", 1, following
        if following in ROLES:
            yield INSERT, "I", 0, following


def inserts_after(role: str) -> Iterator[tuple[int, str, int, str]]:
    """What can still be done after the last turn."""
    return ((INSERT, "I", 0, following) for following in FOLLOWING[role] if following in ROLES)


@lru_cache(CACHED_BLOCKS)
def cheapest_edits(turns: str, start: str, ends: tuple[str, ...]) -> tuple[int, str, str]:
    """Cost, letters and last role of the best edits that lead from role ``start`` to one of ``ends``."""
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == GONE or turn.isupper() else RE_ROLE if turn == OTHER else 0))
    least.reverse()
    best = (len(turns) * DELETE + 3 * INSERT, "~", "")
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, at, role = stack.pop()
        if (cost + least[at], audit) >= best[:2] or (cost, audit) >= reached.get((at, role), (cost, "~")):
            continue
        reached[at, role] = cost, audit
        if at == len(turns) and role in ends:
            best = cost, audit, role
            continue
        edits = edits_of(turns[at], role) if at < len(turns) else inserts_after(role)
        branches = [(cost + price, audit + letter, at + used, following) for price, letter, used, following in edits]
        stack += sorted(branches, key=lambda b: (b[0] + least[b[2]], b[1]), reverse=True)
    return best


def repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a whole conversation sound.

    Between blocks, each role keeps its best chain. Inserting never pays over a
    whole conversation, so all chains that can win have one letter per turn,
    and comparing them block by block orders them as comparing them whole.
    """
    if len(turns) <= BLOCK:
        return cheapest_edits(turns, "", SOUND_ENDS)[:2]
    chains: dict[str, tuple[int, int, tuple | None]] = {"": (0, 0, None)}
    for first in range(0, len(turns), BLOCK):
        block = turns[first : first + BLOCK]
        longer: dict[str, tuple[int, int, str, str]] = {}
        for start, (before, order, _) in chains.items():
            for end in FOLLOWING:
                if end not in ("", "s") or start in ("", end):
                    cost, audit, reached = cheapest_edits(block, start, (end,))
                    if audit != "~":
                        longer[end] = min(longer.get(end, (before + cost, order, audit, start)), (before + cost, order, audit, start))
        places = {key: place for place, key in enumerate(sorted({chain[1:3] for chain in longer.values()}))}
        chains = {
            end: (cost, places[order, audit], (chains[start][2], audit)) for end, (cost, order, audit, start) in longer.items()
        }
    cost, _, chain = min((chains[end] for end in SOUND_ENDS if end in chains), key=lambda c: c[:2])
    blocks = []
    while chain is not None:
        chain, audit = chain
        blocks.append(audit)
    return cost, "".join(reversed(blocks))


class Conversation:
    """The turns of one conversation as they stream in, and their repair."""

    def __init__(self, key: object):
        self.key = key
        self.codes: list[str] = []
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.role = None
        self.numbers = 0
        self.kept = SpooledTemporaryFile(SPOOLED)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.numbers += 1
        self.role = role
        self.codes.append(turn_code(role, fault))
        pickle.dump((role, text), self.kept)

    def repaired(self, audit: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn after the edits."""
        self.kept.seek(0)
        before = ""
        for edit in audit:
            role, text = ("", "") if edit == "I" else pickle.load(self.kept)
            if edit == "D":
                continue
            if edit in "IR":
                role = ROLES[next(r for r in FOLLOWING[before] if r in ROLES)]
            before = role[:1]
            yield role, text
        self.kept.close()

    def report(self) -> dict:
        cost, audit = repair("".join(self.codes))
        digest, joint = hashlib.sha256(), ""
        for role, text in self.repaired(audit):
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"conv_id": self.key, "gaps": gaps, **self.counts, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}

    def rows(self) -> Iterator[dict]:
        repaired = self.repaired(repair("".join(self.codes))[1])
        return ({"conv_id": self.key, "turn": at, "role": role, "text": text} for at, (role, text) in enumerate(repaired))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """Whole conversations from turns that arrive sorted."""
    current = None
    for batch in batches:
        for key, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = Conversation(key)
            current.add(*turn)
    if current is not None:
        yield current


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, with the first fault of each: blank, duplicate or truncated.

    Turns are ordered by number (null first), then role and text. A null role
    or text counts as one space. One shuffle by conversation serves both sorts.
    """
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    numbered = filled.repartition("conv_id").withColumn("copy", F.row_number().over(copies))
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    in_order = numbered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
    return in_order.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _per_conversation(turns: DataFrame, rows_of, columns: str) -> DataFrame:
    ordered = sorted_turns(turns)
    key = ordered.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {columns}"
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for conversation in conversations(batches):
            for row in rows_of(conversation):
                rows.append(row)
                size += 100 + len(row.get("text", "")) + len(row.get("audit", ""))
                if size > SPOOLED:
                    yield pa.RecordBatch.from_pylist(rows, arrow)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow)

    return ordered.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns of every conversation: ``conv_id``, ``turn`` (from 0), ``role``, ``text``.

    ``turns`` has the same columns and any others, which are ignored. A
    conversation that can't be saved has no rows. Null ids are one conversation.
    """
    return _per_conversation(turns, Conversation.rows, "turn long, role string, text string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles don't follow each other. ``audit`` has one letter per edit, ``cost`` is
    their price, and ``repaired_sha256`` is the digest of the repaired turns as
    ``role:text`` lines.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _per_conversation(turns, lambda c: [c.report()], f"{counts}, audit string, repaired_sha256 string")
