"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet file per table (``positions``, ``raw_pages``,
``geo_responses``, ``gazetteer``, ``tracked_cities``, ``search_queries``,
``tracked_brands``). These are the entry points a scheduler or notebook calls;
each reads the tables with fixed schemas and runs one plan over all of them,
with the dashboard's default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope import functions as fn
from rankscope.operators import aggregates, filters, pages, products
from rankscope.operators.ordering import with_ordinal
from rankscope.operators.sizing import value_list
from rankscope.plans import daily_summaries, dashboard, history, ingest, openings, reports
from rankscope.session import configure, work_dir
from rankscope.sources import geo, geo_requests, positions_store, requests
from rankscope.sources.tables import TableFolder

# Dashboard defaults: the brand of the brand cards, the cities of the city
# filter preview, and the days the date filter keeps by default (the latest
# stored day and the two before it).
BRAND = "Kalvaro"
DEFAULT_DAYS = 3
CITIES = ["Северогорск", "Port Aldery"]
# The search endpoint and the fixed context fragment of the URL previews.
SEARCH = requests.SearchEndpoint(base="https://search.example.invalid/catalog")
GEO_ENDPOINT = "https://geo.example.invalid/info"
PREVIEW_XINFO = "dest=-1&spp=30"
SOURCE_ZONE = "Europe/Moscow"
TARGET_ZONE = "UTC"


def _tables(spark: SparkSession, folder: str) -> TableFolder:
    configure(spark)
    return TableFolder(spark, folder)


# ---- landed pages --------------------------------------------------------------------------


def ok_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.ok_pages(_tables(spark, folder).raw_pages())


def page_cap(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_cap(_tables(spark, folder).raw_pages())


def explode_cards(spark: SparkSession, folder: str) -> DataFrame:
    return pages.explode_cards(_tables(spark, folder).raw_pages())


def tracked_brands(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pages.tracked_cards(t.raw_pages(), t.tracked_brands())


def first_size_price(spark: SparkSession, folder: str) -> DataFrame:
    return pages.card_prices(_tables(spark, folder).raw_pages())


def listing_position(spark: SparkSession, folder: str) -> DataFrame:
    return pages.listing_position(_tables(spark, folder).raw_pages())


def decode_page(spark: SparkSession, folder: str) -> DataFrame:
    return pages.decode_page(_tables(spark, folder).raw_pages())


def nested_get(spark: SparkSession, folder: str) -> DataFrame:
    return pages.nested_get(_tables(spark, folder).raw_pages())


def valid_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pages.valid_runs(t.raw_pages(), t.tracked_brands())


def rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pages.rejected_runs(t.raw_pages(), t.tracked_brands())


def collect_positions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return pages.collect_positions(t.raw_pages(), t.tracked_brands())


def stamp_run(spark: SparkSession, folder: str) -> DataFrame:
    return collect_positions(spark, folder)


def combine_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return t.positions().unionByName(pages.collect_positions(t.raw_pages(), t.tracked_brands()))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_catalog(_tables(spark, folder).raw_pages())


def shelf_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return products.shelf_share(t.raw_pages(), t.tracked_brands())


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    return products.title_words(_tables(spark, folder).raw_pages())


def query_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return products.query_overlap(_tables(spark, folder).raw_pages())


# ---- request side ------------------------------------------------------------------------


def city_geocode(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return geo.city_geocode(t.tracked_cities(), t.gazetteer())


def city_context(spark: SparkSession, folder: str) -> DataFrame:
    return geo.city_context(_tables(spark, folder).geo_responses())


def resolved_cities(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return geo.resolved_cities(t.geo_responses(), t.gazetteer(), t.tracked_cities())


def skipped_cities(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return geo.skipped_cities(t.geo_responses(), t.gazetteer(), t.tracked_cities())


def suggest_cities(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return geo_requests.suggest_cities(t.tracked_cities(), t.gazetteer())


def request_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.request_grid(t.tracked_cities(), t.search_queries())


def request_url(spark: SparkSession, folder: str) -> DataFrame:
    return requests.request_url(_tables(spark, folder).search_queries(), SEARCH, PREVIEW_XINFO)


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return requests.request_plan(t.geo_responses(), t.gazetteer(), t.tracked_cities(), t.search_queries(), SEARCH)


def strip_blanks(spark: SparkSession, folder: str) -> DataFrame:
    queries = requests.distinct_queries(_tables(spark, folder).search_queries())
    return queries.select("query", fn.strip_blanks("query").alias("searched"))


# ---- stored table ------------------------------------------------------------------------


def scan_positions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return positions_store.scan_positions(spark, t.path("positions"))


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return positions_store.ensure_table_report(spark, t.path("positions"))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job over the landed pages into fresh tables and return its audit."""
    t = _tables(spark, folder)
    root = work_dir(spark, "run-audit")
    geo_tables = (t.geo_responses(), t.gazetteer(), t.tracked_cities())
    report = ingest.ingest_run(
        spark,
        t.raw_pages(),
        t.tracked_brands(),
        table=f"{root}/positions",
        audit_table=f"{root}/audit",
        quarantine_table=f"{root}/quarantine",
        skipped_cities=geo.skipped_cities(*geo_tables),
        geo_runs=geo.geo_runs(t.geo_responses()),
    )
    return report.audit


# ---- filters -----------------------------------------------------------------------------


def date_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of the latest stored day and the two days before it."""
    positions = _tables(spark, folder).positions()
    last = filters.latest_day(positions)
    if last is None:
        return positions
    return filters.date_filter(positions, last - dt.timedelta(days=DEFAULT_DAYS - 1), last)


def city_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filters.city_filter(_tables(spark, folder).positions(), CITIES)


def brand_filter(spark: SparkSession, folder: str) -> DataFrame:
    return filters.brand_filter(_tables(spark, folder).positions(), BRAND)


# ---- aggregates --------------------------------------------------------------------------


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.count_rows(_tables(spark, folder).positions())


def distinct_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.distinct_dimensions(_tables(spark, folder).positions())


def attach_scalars(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.attach_scalars(_tables(spark, folder).positions())


def grouped_avg(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.grouped_avg(_tables(spark, folder).positions())


def global_avg(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.global_avg(_tables(spark, folder).positions())


def grouped_min(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.grouped_min(_tables(spark, folder).positions())


def running_avg_position(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.running_avg_position(_tables(spark, folder).positions())


def round_to_int(spark: SparkSession, folder: str) -> DataFrame:
    positions = _tables(spark, folder).positions()
    return positions.groupBy(fn.day_of("created_at").alias("day")).agg(
        fn.round_to_int(F.avg("position")).alias("avg_position")
    )


def ratio(spark: SparkSession, folder: str) -> DataFrame:
    positions = _tables(spark, folder).positions()
    dims = aggregates.distinct_dimensions(positions)
    per_brand = positions.groupBy("brand").agg(F.count(F.lit(1)).alias("rows"))
    return per_brand.select(
        "brand",
        fn.ratio(
            F.col("rows"),
            dims.select("n_cities").scalar(),
            dims.select("n_queries").scalar(),
            F.lit(reports.SLOTS),
        ).alias("ratio"),
    )


# ---- scalar functions over the stored stamps -----------------------------------------------


def _stamps(spark: SparkSession, folder: str) -> DataFrame:
    positions = _tables(spark, folder).positions()
    return positions.select("created_at").where(F.col("created_at").isNotNull()).distinct()


def hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return _stamps(spark, folder).select("created_at", fn.hour_bucket("created_at").alias("hour"))


def day_label(spark: SparkSession, folder: str) -> DataFrame:
    return _stamps(spark, folder).select("created_at", fn.day_label("created_at").alias("day"))


def day_of(spark: SparkSession, folder: str) -> DataFrame:
    return _stamps(spark, folder).select("created_at", fn.day_of("created_at").alias("day"))


def to_zone(spark: SparkSession, folder: str) -> DataFrame:
    return _stamps(spark, folder).select(
        "created_at", fn.to_zone("created_at", SOURCE_ZONE, TARGET_ZONE).alias("converted")
    )


def product_label(spark: SparkSession, folder: str) -> DataFrame:
    positions = _tables(spark, folder).positions()
    pairs = positions.select("brand", "name").distinct()
    return pairs.select("brand", "name", fn.product_label("brand", "name").alias("product"))


def sort_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    hours = _tables(spark, folder).positions().select(fn.hour_bucket("created_at").alias("hour")).distinct()
    return with_ordinal(hours, F.asc_nulls_last("hour")).select("hour", "ordinal")


def sort_by_day_label(spark: SparkSession, folder: str) -> DataFrame:
    days = _tables(spark, folder).positions().select(fn.day_label("created_at").alias("day")).distinct()
    return with_ordinal(days, F.asc_nulls_last("day")).select("day", "ordinal")


# ---- history -----------------------------------------------------------------------------


def daily_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    return history.daily_rank_change(_tables(spark, folder).positions())


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_gaps(_tables(spark, folder).positions())


def _summaries(spark: SparkSession, folder: str) -> str:
    location = work_dir(spark, "daily-summaries")
    daily_summaries.refresh(_tables(spark, folder).positions(with_partition=True), location)
    return location


def summarised_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly trend from daily summaries of the stored rows."""
    return daily_summaries.hourly_trend(spark, _summaries(spark, folder))


def summarised_product_position(spark: SparkSession, folder: str) -> DataFrame:
    """Positions per product and phrase from daily summaries of the stored rows."""
    return daily_summaries.product_query_position(spark, _summaries(spark, folder))


def brand_duels(spark: SparkSession, folder: str) -> DataFrame:
    return history.brand_duels(_tables(spark, folder).positions())


def rank_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return history.rank_shifts(_tables(spark, folder).positions())


def shelf_at_opening(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return openings.shelf_at_opening(t.positions(), t.dashboard_views())


def dashboard_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return openings.dashboard_quartiles(t.positions(), t.dashboard_views())


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the filtered tables of every dashboard opening; returns the brand table."""
    t = _tables(spark, folder)
    return dashboard.dashboard_report(t.positions(), t.dashboard_views(), work_dir(spark, "dashboard"))


# ---- reports -----------------------------------------------------------------------------


def hourly_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_impressions(_tables(spark, folder).positions())


def hourly_presence_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_presence_share(_tables(spark, folder).positions())


def hourly_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_avg_price(_tables(spark, folder).positions())


def hourly_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_trend_report(_tables(spark, folder).positions())


def daily_impressions_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_impressions_price(_tables(spark, folder).positions())


def brand_impressions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_impressions(_tables(spark, folder).positions())


def brand_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_share(_tables(spark, folder).positions())


def brand_avg_position(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_avg_position(_tables(spark, folder).positions(), BRAND)


def brand_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_avg_price(_tables(spark, folder).positions(), BRAND)


def product_query_position(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_query_position(_tables(spark, folder).positions())


def brand_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_daily_share(_tables(spark, folder).positions())


def brand_rank_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_rank_bands(_tables(spark, folder).positions())


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listing_churn(_tables(spark, folder).positions())


def report_clock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_clock(_tables(spark, folder).dashboard_views())


def product_query_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    phrases = value_list(t.search_queries(), "query").first()["query"]
    return reports.product_query_pivot(t.positions(), phrases)


# ---- Reference SQL (DuckDB) for the jobs defined here ----------------------------------------

SCAN_POSITIONS_SQL = "SELECT name, brand, position, price, created_at, query, city FROM positions"

DATE_FILTER_SQL = """
WITH last AS (SELECT max(CAST(created_at AS DATE)) AS d FROM positions)
SELECT p.* FROM positions AS p, last
WHERE CAST(p.created_at AS DATE) BETWEEN last.d - 2 AND last.d
"""

CITY_FILTER_SQL = "SELECT * FROM positions WHERE city IN ('Северогорск', 'Port Aldery')"

BRAND_FILTER_SQL = "SELECT * FROM positions WHERE brand = 'Kalvaro'"

ROUND_TO_INT_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(round(avg(position)) AS INTEGER) AS avg_position
FROM positions GROUP BY 1
"""

HOUR_BUCKET_SQL = """
SELECT DISTINCT created_at, date_trunc('hour', created_at) AS hour FROM positions WHERE created_at IS NOT NULL
"""

DAY_LABEL_SQL = """
SELECT DISTINCT created_at, strftime(created_at, '%d-%m-%Y') AS day FROM positions WHERE created_at IS NOT NULL
"""

DAY_OF_SQL = """
SELECT DISTINCT created_at, CAST(created_at AS DATE) AS day FROM positions WHERE created_at IS NOT NULL
"""

TO_ZONE_SQL = """
SELECT DISTINCT created_at,
       CAST(timezone('UTC', timezone('Europe/Moscow', created_at)) AS TIMESTAMP) AS converted
FROM positions WHERE created_at IS NOT NULL
"""

PRODUCT_LABEL_SQL = """
SELECT DISTINCT brand, name, brand || ' ' || name AS product FROM positions
"""

SORT_BY_HOUR_SQL = """
SELECT hour, CAST(row_number() OVER (ORDER BY hour ASC NULLS LAST) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT date_trunc('hour', created_at) AS hour FROM positions)
ORDER BY ordinal
"""

SORT_BY_DAY_LABEL_SQL = """
SELECT day, CAST(row_number() OVER (ORDER BY day ASC NULLS LAST) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT strftime(created_at, '%d-%m-%Y') AS day FROM positions)
ORDER BY ordinal
"""

STRIP_BLANKS_SQL = """
SELECT DISTINCT query,
       regexp_replace(replace(replace(query, ' ', ''), chr(10), ''),
                      '^[\\t\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\x0b\\x0c\\r\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
                      '', 'g') AS searched
FROM search_queries
"""


def _combined_sql() -> str:
    return (
        "SELECT name, brand, position, price, created_at, query, city FROM positions UNION ALL ("
        + pages.COLLECT_POSITIONS_SQL
        + ")"
    )


COMBINE_BATCHES_SQL = _combined_sql()

# The stored table exists, so creating it is a no-op that reports so.
ENSURE_TABLE_SQL = "SELECT true AS existed"
