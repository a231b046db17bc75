"""Operators over landed search pages: decode, rank, validate, price.

Layout of the work, chosen for large landing tables:

* Bodies are parsed once, map-side, into a compact per-page row: the page
  key, the status, a page-level problem code and an array of compact cards
  (index, name, brand, key-presence flags, size count, first basic price).
  The body text never enters a shuffle.
* Copies of a landed page are dropped by an aggregate with map-side partial
  aggregation, then compact pages are clustered by listing (run, city,
  phrase). A listing is at most ``max_page`` pages, so no key can be hot, and
  each counted page gets its card offset from a window over the listing's
  pages (two or three rows), not over cards.
* Every problem that spoils a run is found on its page, map-side, with the
  tracked brands at hand as a scalar array. Malformed runs then come from a
  small aggregate (one row per problem page, then one per run) and are
  removed with an anti join, broadcast after a size check: that table has at
  most one row per run and a single timestamp column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions import (
    get_array,
    get_double,
    get_string,
    json_object_text,
    parse_body,
    products_or_empty,
    round_to_int,
)
from rankscope.operators.sizing import value_list
from rankscope.sources.staging import stage_table
from rankscope.schemas import CARD, LISTING, PAGE_KEY

MAX_PAGE = 2
PRICE_DIVISOR = 1000
MISSING_PRICE = -1

# Problems that drop a whole run, in the order a report names the first one.
PROBLEMS = ["transport_error", "not_json", "null_products", "missing_brand", "missing_name", "missing_price"]


def _problem_rank(name: str) -> Column:
    return F.lit(PROBLEMS.index(name))


def distinct_pages(raw_pages: DataFrame) -> DataFrame:
    """Landed pages with copies removed; copies share (created_at, city, query, page)."""
    return raw_pages.dropDuplicates(PAGE_KEY)


def ok_pages(raw_pages: DataFrame) -> DataFrame:
    """Distinct landed pages whose status is exactly 200, columns unchanged."""
    return distinct_pages(raw_pages.where(F.col("status") == 200))


def page_cap(raw_pages: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Distinct landed pages numbered at most ``max_page``, whatever their status."""
    return distinct_pages(raw_pages.where(F.col("page") <= max_page))


# How each card of a page body is first read: every key to its value's text
# (nested values as raw JSON), so a missing key and a JSON null stay apart.
# The body is read as the only element of an array: text after it, or a second value, then shows.
_CARDS_AS_MAPS = "array<struct<products:array<map<string,string>>>>"
_STRICT = {"allowSingleQuotes": "false"}
# The part of a card's first size that pricing reads.
_SIZE = "struct<price:struct<basic:double>>"


def _last_value(entries: Column, key: str) -> Column:
    """The value of the last entry named ``key``: a repeated key keeps its last value."""
    return F.try_element_at(F.filter(entries, lambda e: e["key"] == key), F.lit(-1))["value"]


def _compact_card(card: Column, idx: Column) -> Column:
    return F.struct(
        idx.alias("idx"),
        _last_value(F.map_entries(card), "brand").alias("brand"),
        F.coalesce(F.map_contains_key(card, "name"), F.lit(False)).alias("has_name"),
        F.coalesce(F.map_contains_key(card, "brand"), F.lit(False)).alias("has_brand"),
        card.alias("fields"),
    )


def _priced_card(card: Column) -> Column:
    entries = F.map_entries(card["fields"])
    # Elements stay text, so that an odd one neither hides the others nor changes their number.
    sizes = F.from_json(_last_value(entries, "sizes"), "array<string>")
    return F.struct(
        card["idx"].alias("idx"),
        _last_value(entries, "name").alias("name"),
        card["brand"].alias("brand"),
        card["has_name"].alias("has_name"),
        F.size(sizes).alias("n_sizes"),
        F.from_json(F.get(sizes, 0), _SIZE)["price"]["basic"].alias("basic"),
    )


def tracked_brand_array(tracked_brands: DataFrame) -> Column:
    """The distinct tracked brands as one sorted array (a size-checked scalar subquery)."""
    return value_list(tracked_brands, "brand").scalar()


def compact_pages(raw_pages: DataFrame, brands: Column | None) -> DataFrame:
    """Parse each landed page once into its compact form (map-side, no shuffle).

    Output: the page key, ``status``, ``n_cards`` (cards of a counted
    status-200 page), ``page_problem`` (index into ``PROBLEMS`` of the first
    problem on the page, null if none) and ``cards``: the compact cards whose
    brand is in ``brands`` (every card when ``brands`` is None), each with its
    0-based ``idx`` in the page, name, brand, size count and first basic
    price. The body text is dropped here.

    Cards are read as key/value maps, so a missing ``brand`` or ``name`` key
    is told apart from a JSON null; only kept cards have their sizes parsed.
    A null ``products`` is told apart from a missing one by the body's
    top-level keys, looked up only for those rare pages.
    """
    brand_cols = [brands.alias("_brands")] if brands is not None else []
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    parsed = raw_pages.select(
        *PAGE_KEY,
        "status",
        "body",
        F.when(ok, F.from_json(F.concat(F.lit("["), "body", F.lit("]")), _CARDS_AS_MAPS, _STRICT)).alias("values"),
        json_object_text(F.col("body")).alias("obj_text"),
        *brand_cols,
    )
    single = F.coalesce(F.size("values") == 1, F.lit(False)) & F.col("obj_text")
    parsed = parsed.withColumns({"prods": F.get("values", 0)["products"], "obj_text": single})
    prods = F.col("prods")
    keys = F.when(ok & prods.isNull() & F.col("obj_text"), F.json_object_keys("body"))
    obj = F.col("obj_text") & (prods.isNotNull() | keys.isNotNull())
    no_products_key = F.array().cast("array<map<string,string>>")
    cards = F.when(ok & obj, F.when(prods.isNotNull(), prods).when(~F.array_contains(keys, "products"), no_products_key))
    decoded = parsed.select(
        *PAGE_KEY,
        "status",
        obj.alias("obj"),
        F.transform(cards, _compact_card).alias("cards"),
        *(["_brands"] if brands is not None else []),
    )

    def tracked(c: Column) -> Column:
        return F.array_contains(F.col("_brands"), c["brand"]) if brands is not None else F.lit(True)

    kept = decoded.select(
        *PAGE_KEY,
        "status",
        "obj",
        F.coalesce(F.size("cards"), F.lit(0)).alias("n_cards"),
        F.exists("cards", lambda c: ~c["has_brand"]).alias("no_brand"),
        F.transform(F.filter("cards", tracked), _priced_card).alias("cards"),
    )

    def no_price(c: Column) -> Column:
        return (F.coalesce(c["n_sizes"], F.lit(0)) > 0) & c["basic"].isNull()

    page_problem = (
        F.when(F.col("status").isNull(), _problem_rank("transport_error"))
        .when(ok & ~F.col("obj"), _problem_rank("not_json"))
        .when(ok & F.col("cards").isNull(), _problem_rank("null_products"))
        .when(F.col("no_brand"), _problem_rank("missing_brand"))
        .when(F.exists("cards", lambda c: ~c["has_name"]), _problem_rank("missing_name"))
        .when(F.exists("cards", no_price), _problem_rank("missing_price"))
    )
    return kept.select(*PAGE_KEY, "status", "n_cards", page_problem.alias("page_problem"), "cards")


def spread_for_decode(raw_pages: DataFrame) -> DataFrame:
    """Round-robin landed pages over the cores when the scan yields fewer splits.

    Parsing bodies is the costly step. A landing table of many files already
    scans in parallel and is left as it is; a single large file written as
    one row group would otherwise be parsed by one task.
    """
    try:
        target = raw_pages.sparkSession.sparkContext.defaultParallelism
        splits = raw_pages.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return raw_pages
    if splits < target:
        return raw_pages.repartition(target)
    return raw_pages


def counted_pages(raw_pages: DataFrame, brands: Column | None, max_page: int = MAX_PAGE) -> DataFrame:
    """``compact_pages`` of the pages that count (page <= max_page)."""
    capped = raw_pages.where(F.col("page") <= max_page) if max_page is not None else raw_pages
    return compact_pages(spread_for_decode(capped), brands)


def listing_offsets(pages: DataFrame) -> DataFrame:
    """Compact pages clustered by listing, copies dropped, each with its card ``offset``.

    ``offset`` is the number of cards on earlier counted pages of the same
    listing; a failed or empty page adds nothing. A listing is at most
    ``max_page`` pages, so the window runs over two or three rows.
    """
    # Copies of a landed page are identical; the aggregate drops them on each
    # map task first, so even a page landed very many times sends one row per
    # task into the shuffle.
    unique = pages.groupBy(*PAGE_KEY).agg(
        *[F.first(c).alias(c) for c in pages.columns if c not in PAGE_KEY]
    )
    earlier = Window.partitionBy(*LISTING).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    counted = F.when(F.col("status") == 200, F.col("n_cards")).otherwise(F.lit(0))
    return unique.withColumn("offset", F.coalesce(F.sum(counted).over(earlier), F.lit(0)).cast("int"))


def ranked_cards(pages: DataFrame) -> DataFrame:
    """One row per kept card of ``listing_offsets`` with its 1-based listing position."""
    exploded = pages.where(F.col("status") == 200).select(*PAGE_KEY, "offset", F.explode("cards").alias("card"))
    return exploded.select(
        *PAGE_KEY,
        F.col("card.idx").alias("idx"),
        (F.col("offset") + F.col("card.idx") + 1).alias("position"),
        F.col("card.name").alias("name"),
        F.col("card.brand").alias("brand"),
        F.col("card.n_sizes").alias("n_sizes"),
        F.col("card.basic").alias("basic"),
    )


def first_size_price(
    n_sizes: Column, basic: Column, divisor: int = PRICE_DIVISOR, missing: int = MISSING_PRICE
) -> Column:
    """First size's basic price / divisor rounded half away from zero; ``missing`` without sizes."""
    return F.when(F.coalesce(n_sizes, F.lit(0)) > 0, round_to_int(basic / F.lit(float(divisor)))).otherwise(
        F.lit(missing)
    )


def rejected_runs_from(pages: DataFrame) -> DataFrame:
    """Per malformed run: the first problem by the ``PROBLEMS`` order and the number of bad pages.

    Problems are reduced per page (copies collapse), then per run: two small
    aggregates with map-side partial aggregation.
    """
    names = F.array(*[F.lit(p) for p in PROBLEMS])
    # Aggregate first and filter after: a filter on the derived problem code
    # would be pushed below the decode and repeat it once per condition.
    per_page = (
        pages.groupBy(*PAGE_KEY)
        .agg(F.min("page_problem").alias("p"))
        .where(F.col("p").isNotNull())
    )
    return per_page.groupBy("created_at").agg(
        F.get(names, F.min("p")).alias("reason"),
        F.count(F.lit(1)).alias("bad_pages"),
    )


def drop_runs(df: DataFrame, bad_runs: DataFrame) -> DataFrame:
    """Rows of ``df`` whose run is not listed in ``bad_runs``.

    ``bad_runs`` is reduced to one timestamp per malformed run and staged
    (it is tiny, and this keeps its size check from recomputing the decode);
    it is broadcast when the check passes, otherwise the anti join shuffles.
    """
    runs = materialize(bad_runs.select("created_at").distinct(), "bad-runs")
    return df.join(runs, "created_at", "left_anti")


def materialize(df: DataFrame, purpose: str = "staged") -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for the compact pages, which both the ranking and the run checks
    read: the bodies are then scanned and parsed once, and the lineage is cut.
    """
    return stage_table(df, purpose)


def collect_positions(
    raw_pages: DataFrame,
    tracked_brands: DataFrame,
    max_page: int = MAX_PAGE,
    price_divisor: int = PRICE_DIVISOR,
    missing_price: int = MISSING_PRICE,
) -> DataFrame:
    """Landed pages to stored impressions (the seven stored columns).

    Every card of a listing is ranked before the brand filter; runs with a
    malformed counted page or tracked card are dropped whole.
    """
    stored, _ = collect_with_rejections(raw_pages, tracked_brands, max_page, price_divisor, missing_price)
    return stored


def collect_with_rejections(
    raw_pages: DataFrame,
    tracked_brands: DataFrame,
    max_page: int = MAX_PAGE,
    price_divisor: int = PRICE_DIVISOR,
    missing_price: int = MISSING_PRICE,
) -> tuple[DataFrame, DataFrame]:
    """``collect_positions`` plus the rejected runs, from one decode of the bodies."""
    pages = materialize(counted_pages(raw_pages, tracked_brand_array(tracked_brands), max_page), "compact-pages")
    rejected = rejected_runs_from(pages)
    stored = drop_runs(ranked_cards(listing_offsets(pages)), rejected).select(
        "name",
        "brand",
        F.col("position").cast("int").alias("position"),
        first_size_price(F.col("n_sizes"), F.col("basic"), price_divisor, missing_price).alias("price"),
        "created_at",
        "query",
        "city",
    )
    return stored, rejected


def rejected_runs(raw_pages: DataFrame, tracked_brands: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Runs dropped whole, with the first problem (by ``PROBLEMS`` order) and bad page count."""
    pages = counted_pages(raw_pages, tracked_brand_array(tracked_brands), max_page)
    return rejected_runs_from(pages).select("created_at", "reason", "bad_pages")


def valid_runs(raw_pages: DataFrame, tracked_brands: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Distinct landed pages (all numbers and statuses) of runs that are not malformed."""
    bad = rejected_runs(raw_pages, tracked_brands, max_page)
    return drop_runs(distinct_pages(raw_pages), bad)


# ---- Page-level views of the landed JSON -------------------------------------------------


def _parsed_ok_pages(raw_pages: DataFrame) -> DataFrame:
    """Status-200 pages with the body parsed once (``v``) and its ``products`` (no shuffle)."""
    pages = raw_pages.where(F.col("status") == 200)
    parsed = pages.select(
        *PAGE_KEY, parse_body(F.col("body")).alias("v"), json_object_text(F.col("body")).alias("obj_text")
    )
    return parsed.select(*PAGE_KEY, "v", products_or_empty("v", "obj_text").alias("products"))


def distinct_by_page(df: DataFrame) -> DataFrame:
    """One row per page key of already decoded pages.

    Copies of a landed page decode to identical rows, so the aggregate keeps
    the first; its map-side partial aggregation drops copies before the
    shuffle, which carries decoded values rather than bodies.
    """
    return df.groupBy(*PAGE_KEY).agg(*[F.first(c).alias(c) for c in df.columns if c not in PAGE_KEY])


def _page_cards(raw_pages: DataFrame, card: Callable[[Column], Column]) -> DataFrame:
    """Distinct status-200 pages with ``cards``: ``card`` applied to every product, in order."""
    decoded = _parsed_ok_pages(raw_pages).select(*PAGE_KEY, F.transform("products", card).alias("cards"))
    return distinct_by_page(decoded)


def _exploded(pages: DataFrame) -> DataFrame:
    return pages.select(*PAGE_KEY, F.posexplode("cards").alias("idx", "card")).select(
        *PAGE_KEY, F.col("idx").cast("int").alias("idx"), "card.*"
    )


def explode_cards(raw_pages: DataFrame) -> DataFrame:
    """One row per card of every distinct status-200 page with a products array.

    ``idx`` is the 0-based place in the array; ``name`` and ``brand`` are the
    JSON strings. Every page number and every run counts, malformed runs
    included.
    """
    pages = _page_cards(
        raw_pages,
        lambda c: F.struct(get_string(c, "$.name").alias("name"), get_string(c, "$.brand").alias("brand")),
    )
    return _exploded(pages)


def tracked_cards(raw_pages: DataFrame, tracked_brands: DataFrame) -> DataFrame:
    """``explode_cards`` rows whose brand is tracked, by exact case-sensitive match."""
    brands = tracked_brand_array(tracked_brands)
    return explode_cards(raw_pages).where(F.array_contains(brands, F.col("brand")))


def card_prices(
    raw_pages: DataFrame, divisor: int = PRICE_DIVISOR, missing: int = MISSING_PRICE
) -> DataFrame:
    """Price of every card: first size's basic / divisor, ``missing`` without sizes.

    Null when the first size has no basic price.
    """

    def price(c: Column) -> Column:
        n_sizes = F.size(get_array(c, "$.sizes"))
        basic = get_double(c, "$.sizes[0].price.basic")
        return F.struct(first_size_price(n_sizes, basic, divisor, missing).alias("price"))

    return _exploded(_page_cards(raw_pages, price))


def listing_position(raw_pages: DataFrame, max_page: int = MAX_PAGE) -> DataFrame:
    """Listing rank of every card of the counted pages, before any brand filter."""
    return ranked_cards(listing_offsets(counted_pages(raw_pages, None, max_page))).select(
        *PAGE_KEY, F.col("idx").cast("int").alias("idx"), F.col("position").cast("int").alias("position")
    )


def detailed_cards(raw_pages: DataFrame, detail: Callable[[Column], Column], max_page: int = MAX_PAGE) -> DataFrame:
    """Cards of ``listing_position`` with their run, listing and position, and the fields of the struct ``detail`` makes of each."""
    pages = _parsed_ok_pages(spread_for_decode(raw_pages.where(F.col("page") <= max_page)))
    cards = pages.select(*PAGE_KEY, F.lit(200).alias("status"), F.transform("products", detail).alias("cards"))
    numbered = listing_offsets(cards.withColumn("n_cards", F.coalesce(F.size("cards"), F.lit(0))))
    exploded = numbered.select(*LISTING, "offset", F.posexplode("cards").alias("idx", "card"))
    return exploded.select(*LISTING, (F.col("offset") + F.col("idx") + 1).cast("int").alias("position"), "card.*")


def unranked_cards(raw_pages: DataFrame, detail: Callable[[Column], Column], max_page: int = MAX_PAGE) -> DataFrame:
    """``detailed_cards`` without positions: each page is read by itself, so this also works on a stream. Copies of pages stay."""
    pages = _parsed_ok_pages(raw_pages.where(F.col("page") <= max_page))
    return pages.select(*LISTING, F.explode(F.transform("products", detail)).alias("card")).select(*LISTING, "card.*")


def decode_page(raw_pages: DataFrame) -> DataFrame:
    """Each distinct status-200 page with its typed products array.

    ``products`` is empty when the body has no products key and null when the
    body is not a JSON object or products is JSON null; ``corrupt`` marks the
    null case.
    """
    typed = F.transform("products", lambda c: F.try_variant_get(c, "$", CARD.simpleString()))
    decoded = _parsed_ok_pages(raw_pages).select(*PAGE_KEY, typed.alias("products"))
    return distinct_by_page(decoded).withColumn("corrupt", F.col("products").isNull())


def nested_get(raw_pages: DataFrame) -> DataFrame:
    """Lookups with defaults: card count, first card's brand, its first basic price."""
    decoded = _parsed_ok_pages(raw_pages).select(
        *PAGE_KEY,
        F.size("products").cast("int").alias("n_cards"),
        F.when(F.col("products").isNotNull(), get_string("v", "$.products[0].brand")).alias("first_brand"),
        F.when(F.col("products").isNotNull(), get_double("v", "$.products[0].sizes[0].price.basic")).alias(
            "first_basic"
        ),
    )
    return distinct_by_page(decoded)


# ---- Reference SQL (DuckDB) stating what each page operator returns --------------------------

# Decoded cards of distinct landed pages: body and products types, every card
# with its 0-based index, key presence, size count, first basic price and
# listing position. ``{page_cap}`` is a predicate on ``page``.
_LANDED_CARDS_SQL = """
WITH pages AS (
  SELECT DISTINCT created_at, city, query, page, status, body, landed_at FROM raw_pages WHERE {page_cap}
), typed AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) END AS body_type FROM pages
), typed2 AS (
  SELECT *, CASE WHEN body_type = 'OBJECT' THEN json_type(body, '$.products') END AS products_type FROM typed
), cards AS (
  SELECT created_at, city, query, page, CAST(i AS INTEGER) AS idx,
         json_extract(body, '$.products[' || i || ']') AS card
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.products') AS BIGINT))) AS i
        FROM typed2 WHERE status = 200 AND products_type = 'ARRAY')
), brands AS (
  SELECT DISTINCT brand FROM tracked_brands WHERE brand IS NOT NULL
), ranked AS (
  SELECT c.*, json_extract_string(card, '$.brand') AS brand, json_extract_string(card, '$.name') AS name,
         json_exists(card, '$.brand') AS has_brand, json_exists(card, '$.name') AS has_name,
         CASE WHEN json_type(card, '$.sizes') = 'ARRAY' THEN json_array_length(card, '$.sizes') ELSE 0 END AS n_sizes,
         TRY_CAST(json_extract_string(card, '$.sizes[0].price.basic') AS DOUBLE) AS basic,
         CAST(row_number() OVER (PARTITION BY created_at, city, query ORDER BY page, idx) AS INTEGER) AS position
  FROM cards AS c
), problems AS (
  SELECT created_at, city, query, page,
         CASE WHEN status IS NULL THEN 0 WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 1 ELSE 2 END AS p
  FROM typed2
  WHERE status IS NULL
     OR (status = 200 AND (body_type IS DISTINCT FROM 'OBJECT'
                           OR (products_type IS NOT NULL AND products_type <> 'ARRAY')))
  UNION ALL
  SELECT created_at, city, query, page, 3 FROM ranked WHERE NOT has_brand
  UNION ALL
  SELECT r.created_at, r.city, r.query, r.page, CASE WHEN NOT r.has_name THEN 4 ELSE 5 END
  FROM ranked AS r JOIN brands AS b ON r.brand = b.brand
  WHERE NOT r.has_name OR (r.n_sizes > 0 AND r.basic IS NULL)
)
"""

OK_PAGES_SQL = "SELECT DISTINCT * FROM raw_pages WHERE status = 200"

PAGE_CAP_SQL = "SELECT DISTINCT * FROM raw_pages WHERE page <= 2"

EXPLODE_CARDS_SQL = _LANDED_CARDS_SQL.format(page_cap="true") + """
SELECT created_at, city, query, page, idx, name, brand FROM ranked
"""

TRACKED_BRANDS_SQL = _LANDED_CARDS_SQL.format(page_cap="true") + """
SELECT created_at, city, query, page, idx, name, r.brand
FROM ranked AS r JOIN brands AS b ON r.brand = b.brand
"""

FIRST_SIZE_PRICE_SQL = _LANDED_CARDS_SQL.format(page_cap="true") + """
SELECT created_at, city, query, page, idx,
       CAST(CASE WHEN n_sizes > 0 THEN round(basic / 1000) ELSE -1 END AS INTEGER) AS price
FROM ranked
"""

LISTING_POSITION_SQL = _LANDED_CARDS_SQL.format(page_cap="page <= 2") + """
SELECT created_at, city, query, page, idx, position FROM ranked
"""

COLLECT_POSITIONS_SQL = _LANDED_CARDS_SQL.format(page_cap="page <= 2") + """
SELECT r.name, r.brand, r.position,
       CAST(CASE WHEN r.n_sizes > 0 THEN round(r.basic / 1000) ELSE -1 END AS INTEGER) AS price,
       r.created_at, r.query, r.city
FROM ranked AS r JOIN brands AS b ON r.brand = b.brand
WHERE r.created_at NOT IN (SELECT created_at FROM problems)
"""

REJECTED_RUNS_SQL = _LANDED_CARDS_SQL.format(page_cap="page <= 2") + """
SELECT created_at,
       (['transport_error', 'not_json', 'null_products', 'missing_brand', 'missing_name', 'missing_price'])[min(p) + 1]
         AS reason,
       count(DISTINCT (city, query, page)) AS bad_pages
FROM problems
GROUP BY created_at
"""

VALID_RUNS_SQL = _LANDED_CARDS_SQL.format(page_cap="page <= 2") + """
SELECT DISTINCT * FROM raw_pages WHERE created_at NOT IN (SELECT created_at FROM problems)
"""

NESTED_GET_SQL = _LANDED_CARDS_SQL.format(page_cap="true") + """
SELECT created_at, city, query, page,
       CAST(CASE WHEN body_type = 'OBJECT' THEN
              CASE WHEN products_type IS NULL THEN 0
                   WHEN products_type = 'ARRAY' THEN json_array_length(body, '$.products') END
            END AS INTEGER) AS n_cards,
       CASE WHEN body_type = 'OBJECT' THEN json_extract_string(body, '$.products[0].brand') END AS first_brand,
       CASE WHEN body_type = 'OBJECT'
            THEN TRY_CAST(json_extract_string(body, '$.products[0].sizes[0].price.basic') AS DOUBLE) END
         AS first_basic
FROM typed2
WHERE status = 200
"""
