"""Fixed schemas of the stored and landed tables.

Every table is read with an explicit schema so that a file written by another
tool (or an empty folder) never changes column types through inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The stored impressions table: one row per stored product card.
POSITIONS = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("price", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)
POSITION_COLUMNS = [f.name for f in POSITIONS.fields]
# The text columns that repeat together in the stored history.
POSITION_TEXTS = {"product": ["name", "brand"], "listing": ["city", "query"]}

# Landed search responses: one row per fetched page; a null status marks a
# transport error.
RAW_PAGES = T.StructType(
    [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)
RAW_PAGE_COLUMNS = [f.name for f in RAW_PAGES.fields]

# Landed replies of the geo endpoint: one row per run and located city.
GEO_RESPONSES = T.StructType(
    [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

GAZETTEER = T.StructType(
    [
        T.StructField("city", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

TRACKED_CITIES = T.StructType([T.StructField("city", T.StringType(), True)])
SEARCH_QUERIES = T.StructType([T.StructField("query", T.StringType(), True)])
TRACKED_BRANDS = T.StructType([T.StructField("brand", T.StringType(), True)])

# The decoded card of a page body: only the fields the ingest reads.
CARD = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField(
            "sizes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "price",
                            T.StructType([T.StructField("basic", T.DoubleType(), True)]),
                            True,
                        )
                    ]
                )
            ),
            True,
        ),
    ]
)
PRODUCTS = T.ArrayType(CARD)

# One row per landed run, as the ingest job reports it.
RUN_AUDIT = T.StructType(
    [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("rows_collected", T.LongType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("dropped", T.BooleanType(), True),
        T.StructField("cities_skipped", T.LongType(), True),
        T.StructField("pages_failed", T.LongType(), True),
        T.StructField("duration_s", T.DoubleType(), True),
    ]
)

# Runs dropped whole by the ingest, with the first problem found.
REJECTED_RUNS = T.StructType(
    [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("bad_pages", T.LongType(), True),
    ]
)

# Key of one listing: the ordered result of one (run, city, phrase).
LISTING = ["created_at", "city", "query"]
PAGE_KEY = LISTING + ["page"]

# Openings of the dashboard, with the filters chosen there; ``opened_at`` is in UTC.
DASHBOARD_VIEWS = T.StructType(
    [
        T.StructField("opened_at", T.TimestampNTZType(), True),
        T.StructField("from_day", T.DateType(), True),
        T.StructField("to_day", T.DateType(), True),
        T.StructField("cities", T.ArrayType(T.StringType()), True),
    ]
)
