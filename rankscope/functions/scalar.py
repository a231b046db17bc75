"""Scalar column functions used by the ingest and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamps are plain wall-clock values (TIMESTAMP_NTZ); none
of these functions consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankscope.functions._cols import ColumnOrName, col


def hour_bucket(ts: ColumnOrName) -> Column:
    """Truncate a wall-clock timestamp to its hour, keeping it zone-free.

    ``date_trunc`` returns a zoned timestamp and so can move a value that falls
    in a daylight-saving gap of the session zone; rebuilding the value from its
    fields cannot.
    """
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_label(ts: ColumnOrName) -> Column:
    """Day-month-year text such as ``01-02-2026``; null stays null."""
    t = col(ts)
    return F.concat(
        F.lpad(F.dayofmonth(t).cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(F.month(t).cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad(F.year(t).cast("string"), 4, "0"),
    )


def day_of(ts: ColumnOrName) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone conversion."""
    return F.to_date(col(ts))


def to_zone(ts: ColumnOrName, source_zone: str, target_zone: str) -> Column:
    """Wall-clock time in ``target_zone`` of the instant ``ts`` denotes in ``source_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), col(ts))


def product_label(brand: ColumnOrName = "brand", name: ColumnOrName = "name") -> Column:
    """Brand, one space, then name, untrimmed; null if either part is null."""
    return F.concat(col(brand), F.lit(" "), col(name))


def round_to_int(x: ColumnOrName) -> Column:
    """Round to an integer with halves away from zero (2.5 -> 3, -2.5 -> -3).

    A plain cast would truncate; ``bround`` would round halves to even.
    """
    return F.round(col(x)).cast("int")


def round_mean_to_int(x: ColumnOrName) -> Column:
    """``round_to_int`` for a mean of means.

    Rounding to nine decimals first absorbs the floating-point error of the
    nested division, so an exact half is not seen as 0.4999999.
    """
    return F.round(F.round(col(x), 9)).cast("int")


def ratio(numerator: ColumnOrName, *divisors: ColumnOrName) -> Column:
    """Fractional ``numerator / (d1 * d2 * ...)``; null when the divisor is 0."""
    denominator = F.lit(1).cast("double")
    for d in divisors:
        denominator = denominator * col(d).cast("double")
    return F.try_divide(col(numerator).cast("double"), denominator)


# Whitespace that is trimmed from the ends of a searched phrase once all
# spaces and newlines are gone: the characters Python's str.strip() removes.
END_WHITESPACE = (
    "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _regex_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


def strip_blanks(s: ColumnOrName) -> Column:
    """Delete every space and newline, then trim other whitespace at both ends."""
    squeezed = F.translate(col(s), " \n", "")
    cls = _regex_class(END_WHITESPACE)
    return F.regexp_replace(squeezed, f"^{cls}+|{cls}+$", "")
