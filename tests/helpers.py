"""Helpers for building small inputs and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession

from rankscope import schemas

RUN = dt.datetime(2025, 10, 17, 22, 0, 2)


def raw_pages(spark: SparkSession, pages: list[dict], run: dt.datetime = RUN) -> DataFrame:
    """Landed pages from dicts with city, query, page, status and body (a dict or a string)."""
    rows = []
    for p in pages:
        body = p.get("body")
        if isinstance(body, (dict, list)):
            body = json.dumps(body, ensure_ascii=False)
        rows.append((p.get("created_at", run), p["city"], p["query"], p["page"], p.get("status"), body, p.get("landed_at", run)))
    return spark.createDataFrame(rows, schemas.RAW_PAGES)


def one_column(spark: SparkSession, name: str, values: list) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def sorted_rows(values: list[tuple]) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=_key)


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)
