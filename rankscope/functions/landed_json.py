"""Lookups into landed JSON bodies.

Bodies are parsed once into Spark's VARIANT type. Unlike ``from_json``, a
variant tells a missing key (SQL null) from a JSON null (a variant null), which
the ingest needs: a card without a ``brand`` key spoils its run, a card whose
brand is JSON null is only skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankscope.functions._cols import ColumnOrName, col


def parse_body(body: ColumnOrName) -> Column:
    """The body as a VARIANT; null when it is not exactly one valid JSON value.

    The parser stops at the end of the first value. Read as the only element of
    an array, a value with other text after it is told apart.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), col(body), F.lit("]")))
    only = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(only, F.try_variant_get(listed, "$[0]", "variant"))


def is_json_object(v: ColumnOrName) -> Column:
    """True when the parsed value is a JSON object; false for anything else or null.

    This converts the object's top level; ``json_object_text`` is cheaper when
    the text is at hand.
    """
    return F.coalesce(F.try_variant_get(col(v), "$", "map<string,variant>").isNotNull(), F.lit(False))


def json_object_text(body: ColumnOrName) -> Column:
    """True when the text starts (after JSON whitespace) with ``{``.

    Together with a successful parse this means the body is a JSON object,
    without converting anything.
    """
    return F.coalesce(F.regexp_like(col(body), F.lit(r"^[ \t\n\r]*\{")), F.lit(False))


def empty_variants() -> Column:
    """An empty ``array<variant>``."""
    return F.array().cast("array<variant>")


def has_key(v: ColumnOrName, path: str) -> Column:
    """True when the path exists, even if its value is JSON null."""
    return F.try_variant_get(col(v), path, "variant").isNotNull()


def is_json_null(v: ColumnOrName, path: str) -> Column:
    """True when the path exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(F.try_variant_get(col(v), path, "variant")), F.lit(False))


def get_string(v: ColumnOrName, path: str) -> Column:
    """A string field; null when missing, JSON null or not convertible."""
    return F.try_variant_get(col(v), path, "string")


def get_double(v: ColumnOrName, path: str) -> Column:
    """A numeric field as a double; null when missing at any level."""
    return F.try_variant_get(col(v), path, "double")


def get_array(v: ColumnOrName, path: str) -> Column:
    """An array field as ``array<variant>``; null when missing, null or not an array."""
    return F.try_variant_get(col(v), path, "array<variant>")


def products_or_empty(v: ColumnOrName, is_object: ColumnOrName) -> Column:
    """The ``products`` array with an empty default when the key is missing.

    Null when the body is not a JSON object (``is_object`` false) or
    ``products`` is JSON null or not an array.
    """
    parsed = col(v)
    return F.when(
        col(is_object) & parsed.isNotNull(),
        F.when(has_key(parsed, "$.products"), get_array(parsed, "$.products")).otherwise(empty_variants()),
    )
