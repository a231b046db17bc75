"""Report filters: inclusive day range, city list, one brand.

Unset filters add no predicate at all. Set filters are static predicates, so
Catalyst pushes them into the Parquet scan; on a table partitioned by
``created_date`` the day range also prunes folders.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.sources.tables import PARTITION_COLUMN

DayLike = "str | _dt.date | None"


def _as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def _ntz(ts: _dt.datetime) -> F.Column:
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_filter(df: DataFrame, from_day=None, to_day=None) -> DataFrame:
    """Rows with ``from_day <= date(created_at) <= to_day``; unset bounds add nothing.

    The predicate is written on the timestamp itself (``created_at >= from``
    and ``created_at < to + 1 day``) so it reaches the scan; a null
    ``created_at`` fails any set bound.
    """
    out = df
    if from_day is not None:
        start = _dt.datetime.combine(_as_date(from_day), _dt.time())
        out = out.where(F.col("created_at") >= _ntz(start))
        if PARTITION_COLUMN in df.columns:
            out = out.where(F.col(PARTITION_COLUMN) >= F.lit(start.date()))
    if to_day is not None:
        end = _dt.datetime.combine(_as_date(to_day) + _dt.timedelta(days=1), _dt.time())
        out = out.where(F.col("created_at") < _ntz(end))
        if PARTITION_COLUMN in df.columns:
            out = out.where(F.col(PARTITION_COLUMN) <= F.lit(_as_date(to_day)))
    return out


def city_filter(df: DataFrame, cities: Sequence[str] | None = None) -> DataFrame:
    """Rows whose city is one of ``cities`` exactly; ``None`` keeps every row."""
    if cities is None:
        return df
    return df.where(F.col("city").isin(list(cities)))


def brand_filter(df: DataFrame, brand: str) -> DataFrame:
    """Rows whose brand equals ``brand`` exactly (case-sensitive; null never matches)."""
    return df.where(F.col("brand") == F.lit(brand))


def report_filters(df: DataFrame, from_day=None, to_day=None, cities: Sequence[str] | None = None) -> DataFrame:
    """The dashboard's date and city filters together."""
    return city_filter(date_filter(df, from_day, to_day), cities)


def latest_day(df: DataFrame) -> _dt.date | None:
    """The latest calendar day of ``created_at`` (one scalar brought to the driver)."""
    row = df.agg(F.max(F.to_date("created_at")).alias("d")).first()
    return row["d"] if row else None
