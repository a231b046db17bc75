"""Remove passages of lines that an earlier document, or an earlier place, already holds.

Three consecutive lines form a window. A window whose lines occur more than
once in the corpus stays at its first place; every later place loses the lines
it covers. Overlapping windows merge, so a repeated passage of any length from
three lines on goes as a whole.

Only window fingerprints (a few numbers per line) are grouped and joined. A
common window is reduced by partial aggregation before it is shuffled. The
repeated windows are then staged as a table, because adaptive execution can
split the large partitions of a join only if no side comes straight from an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.llm.columns import others, packed
from rankscope.sources.staging import stage_table

WINDOW_LINES = 3


def trimmed(line: Column) -> Column:
    """The line without white space at its ends."""
    return F.trim(line, F.lit(" \t\r\f\v"))


def line_windows(text: Column, size: int = WINDOW_LINES) -> Column:
    """Array of (mark, middle, start, end): each run of ``size`` consecutive non-blank lines.

    Lines are compared without surrounding white space, so line ends of one or
    two characters make no difference. ``start`` and ``end`` are
    0-based line numbers in the text, blank lines included, so a window also
    covers the blank lines between its own. ``mark`` hashes all lines of the
    window and ``middle`` one of them: together they identify it.
    """
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, at: F.struct(F.when(trimmed(line) != "", F.xxhash64(trimmed(line))).alias("hash"), at.alias("at")),
    )
    full = F.filter(lines, lambda line: line["hash"].isNotNull())

    def windows(kept: Column) -> Column:
        def window(at: Column) -> Column:
            inside = [F.get(kept, at + i) for i in range(size)]
            return F.struct(
                F.xxhash64(*[line["hash"] for line in inside]).alias("mark"),
                inside[size // 2]["hash"].alias("middle"),
                inside[0]["at"].alias("start"),
                inside[-1]["at"].alias("end"),
            )

        return F.transform(F.sequence(F.lit(0), F.size(kept) - size), window)

    # The one-element outer array names the filtered lines once, so that they are not worked out anew per window.
    return F.flatten(F.transform(F.filter(F.array(full), lambda kept: F.size(kept) >= size), windows))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the lines in ``spans``, an array of (start, end) sorted by start.

    Windows of equal length have their ends in the order of their starts, so
    what stays is the stretch between one span's end and the next one's start.
    """
    lines = F.split(text, "\n")

    def stretch(span: Column, at: Column) -> Column:
        following = F.coalesce(F.get(spans, at + 1)["start"], F.size(lines))
        return F.slice(lines, span["end"] + 2, F.greatest(following - span["end"] - 1, F.lit(0)))

    head = F.slice(lines, F.lit(1), F.get(spans, F.lit(0))["start"])
    return F.array_join(F.concat(head, F.flatten(F.transform(spans, stretch))), "\n")


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated three-line passages removed and a column ``lines_removed``.

    The first place of a window is the one with the smallest id (null first),
    then the smallest row fingerprint, then the smallest line number. Rows
    with equal id and equal text are one document stored twice: they get equal
    results and do not count as repeats of each other. Null and empty texts,
    and texts of fewer than three non-blank lines, stay as they are. No row is
    dropped: a text whose every line is a repeat becomes empty. Other columns
    pass unchanged; an input column named ``lines_removed`` is replaced.
    """
    columns = others(docs, "lines_removed")
    id_, text = F.col(f"`{id_column}`"), F.col(f"`{text_column}`")
    # Two hashes that are never null stand for a row's id and text.
    keys = [F.xxhash64(id_, text).alias("key_a"), F.xxhash64(text, id_).alias("key_b")]
    rows = docs.select(packed(others(docs, "lines_removed", text_column)).alias("row"), text.alias("text"), *keys)
    place = F.struct("id", "key_a", "key_b", F.col("w.start").alias("start"))
    found = docs.select(id_.alias("id"), *keys, F.explode(line_windows(text)).alias("w"))
    found = found.select("w.mark", "w.middle", place.alias("place"), F.col("w.end").alias("end"))
    repeated = stage_table(
        found.groupBy("mark", "middle")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("mark", "middle", "first"),
        "repeated-windows",
    )
    spans = (
        found.join(repeated, ["mark", "middle"])
        .where(F.col("place") > F.col("first"))
        .groupBy("place.key_a", "place.key_b")
        .agg(F.sort_array(F.collect_set(F.struct(F.col("place.start").alias("start"), "end"))).alias("spans"))
    )
    joined = rows.join(spans, ["key_a", "key_b"], "left")
    clean = F.when(F.col("spans").isNotNull(), without_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    cleaned = joined.withColumn("clean", clean)
    left = F.when(F.col("clean") == "", 0).otherwise(F.size(F.split("clean", "\n")))
    removed = F.when(F.col("spans").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - left)
    return cleaned.select(
        *[(F.col("clean") if c.lower() == text_column.lower() else F.col("row").getField(c)).alias(c) for c in columns],
        removed.cast("int").alias("lines_removed"),
    )
