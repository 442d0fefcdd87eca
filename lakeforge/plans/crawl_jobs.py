"""Crawl queries and the raw-layer load, each a function of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import crawl_diff
from lakeforge.plans.layers import raw_lines
from lakeforge.session import work_path
from lakeforge.sources import crawl, raw_layer
from lakeforge.sources.tables import publish, read_published, read_source


def _inputs(spark: SparkSession, root: str):
    return (read_source(spark, root, "crawl_starts").select("start_id", "start_url"),
            read_source(spark, root, "listing_pages"))


def follow_listing_chains(spark: SparkSession, root: str) -> DataFrame:
    """Pages reached by each crawl start's chain, in order, with how the chain ended."""
    pages = crawl.chain_pages(*_inputs(spark, root))
    return pages.select("start_id", "page_no", "page_url", "n_results", "end_kind")


def listed_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item listed on a reached page."""
    return crawl.listed_items(crawl.chain_pages(*_inputs(spark, root)))


def fetch_latest_details(spark: SparkSession, root: str) -> DataFrame:
    """Latest detail response of every distinct listed URL."""
    items = crawl.listed_items(crawl.chain_pages(*_inputs(spark, root)))
    return crawl.fetch_details(items, read_source(spark, root, "entity_responses"))


def crawl_chain_health(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl start: pages, items, empty pages, failed attempts and outcome."""
    return crawl.chain_health(*_inputs(spark, root))


def listing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Listed-but-not-fetched, fetched-but-not-listed, listed-twice and failed URLs."""
    items = crawl.listed_items(crawl.chain_pages(*_inputs(spark, root)))
    return crawl.reconcile(items, read_source(spark, root, "entity_responses"))


def fetch_attempt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fetch attempts by kind, status and whether superseded."""
    return crawl.attempt_summary(read_source(spark, root, "listing_pages"),
                                 read_source(spark, root, "entity_responses"))


def build_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """Crawl every chain, fetch each listed document and land them as a new load."""
    starts, pages = _inputs(spark, root)
    load_id, _ = raw_layer.land_raw_layer(starts, pages, read_source(spark, root, "entity_responses"),
                                       work_path(spark, "raw"), work_path(spark, "raw_summary"))
    return raw_layer.read_raw(spark, work_path(spark, "raw"), load_id)


def _diff_sides(spark: SparkSession, root: str):
    return (crawl_diff.old_side(raw_lines(spark, root)),
            crawl_diff.new_side(read_source(spark, root, "entity_responses")))


def silver_upsert_from_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Merge the new crawl into silver by id and publish the merged table in one commit."""
    merged = crawl_diff.upsert(*_diff_sides(spark, root))
    publish(merged, work_path(spark, "silver"))
    return read_published(spark, work_path(spark, "silver"))


def crawl_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Creatures on both sides whose silver columns changed, with the changed names."""
    return crawl_diff.changes(*_diff_sides(spark, root))


def new_and_removed_entities(spark: SparkSession, root: str) -> DataFrame:
    """Creature ids found only in the new crawl or only in the landed layer."""
    return crawl_diff.one_sided(*_diff_sides(spark, root))


def _diff_sides_sql() -> str:
    from lakeforge.plans.reports import silver_sql
    old = silver_sql("raw_lines", "row_id")
    latest = ("(SELECT url, fetched_at, body FROM entity_responses "
              "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1 "
              "AND status = 200)")
    new = silver_sql(latest, "url, fetched_at", "body")
    cols = ("name, hp, attack, defense, special_attack, special_defense, speed, primary_type, "
            "secondary_type, height, weight")
    return f"""
WITH o AS (SELECT id, {cols} FROM ({old}) x WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1),
n AS (SELECT id, {cols} FROM ({new}) y WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, url DESC) = 1)"""


# DuckDB statements of what the crawl comparisons return (tables as views).
SILVER_UPSERT_FROM_CRAWL_SQL = _diff_sides_sql() + """
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN n.id IS NOT NULL THEN n.name ELSE o.name END AS name,
       CASE WHEN n.id IS NOT NULL THEN n.hp ELSE o.hp END AS hp,
       CASE WHEN n.id IS NOT NULL THEN n.attack ELSE o.attack END AS attack,
       CASE WHEN n.id IS NOT NULL THEN n.defense ELSE o.defense END AS defense,
       CASE WHEN n.id IS NOT NULL THEN n.special_attack ELSE o.special_attack END AS special_attack,
       CASE WHEN n.id IS NOT NULL THEN n.special_defense ELSE o.special_defense END AS special_defense,
       CASE WHEN n.id IS NOT NULL THEN n.speed ELSE o.speed END AS speed,
       CASE WHEN n.id IS NOT NULL THEN n.primary_type ELSE o.primary_type END AS primary_type,
       CASE WHEN n.id IS NOT NULL THEN n.secondary_type ELSE o.secondary_type END AS secondary_type,
       CASE WHEN n.id IS NOT NULL THEN n.height ELSE o.height END AS height,
       CASE WHEN n.id IS NOT NULL THEN n.weight ELSE o.weight END AS weight,
       CASE WHEN n.id IS NOT NULL THEN 'new' ELSE 'old' END AS source
FROM o FULL OUTER JOIN n ON o.id = n.id
"""

CRAWL_CHANGE_REPORT_SQL = _diff_sides_sql() + """,
d AS (
  SELECT o.id, list_filter([
    CASE WHEN o.attack IS DISTINCT FROM n.attack THEN 'attack' END,
    CASE WHEN o.defense IS DISTINCT FROM n.defense THEN 'defense' END,
    CASE WHEN o.height IS DISTINCT FROM n.height THEN 'height' END,
    CASE WHEN o.hp IS DISTINCT FROM n.hp THEN 'hp' END,
    CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
    CASE WHEN o.primary_type IS DISTINCT FROM n.primary_type THEN 'primary_type' END,
    CASE WHEN o.secondary_type IS DISTINCT FROM n.secondary_type THEN 'secondary_type' END,
    CASE WHEN o.special_attack IS DISTINCT FROM n.special_attack THEN 'special_attack' END,
    CASE WHEN o.special_defense IS DISTINCT FROM n.special_defense THEN 'special_defense' END,
    CASE WHEN o.speed IS DISTINCT FROM n.speed THEN 'speed' END,
    CASE WHEN o.weight IS DISTINCT FROM n.weight THEN 'weight' END], lambda x: x IS NOT NULL)
    AS changed
  FROM o JOIN n ON o.id = n.id)
SELECT id, changed FROM d WHERE len(changed) > 0
"""

NEW_AND_REMOVED_ENTITIES_SQL = _diff_sides_sql() + """
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'new_only' ELSE 'old_only' END AS side,
       CASE WHEN o.id IS NULL THEN n.name ELSE o.name END AS name,
       CASE WHEN o.id IS NULL THEN n.primary_type ELSE o.primary_type END AS primary_type
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
"""


_LATEST_PAGES_SQL = """
latest AS (
  SELECT page_url, status, body FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC) = 1),
pages AS (
  SELECT page_url, body, json_extract_string(body, '$.next') AS nxt,
         json_exists(body, '$.next') AS has_next,
         CAST(json_array_length(json_extract(body, '$.results')) AS INTEGER) AS n_results
  FROM latest
  WHERE status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'),
walk(start_id, page_no, page_url) AS (
  SELECT start_id, 1, start_url FROM crawl_starts
  UNION ALL
  SELECT w.start_id, w.page_no + 1, p.nxt FROM walk w JOIN pages p ON p.page_url = w.page_url
  WHERE p.nxt IS NOT NULL AND p.nxt <> '')"""

FOLLOW_LISTING_CHAINS_SQL = f"""
WITH RECURSIVE {_LATEST_PAGES_SQL}
SELECT w.start_id, CAST(w.page_no AS INTEGER) AS page_no, w.page_url, p.n_results,
       CASE WHEN NOT p.has_next THEN 'absent' WHEN p.nxt IS NULL THEN 'null'
            WHEN p.nxt = '' THEN 'empty' END AS end_kind
FROM walk w JOIN pages p USING (page_url)
"""

LISTED_ITEMS_SQL = f"""
WITH RECURSIVE {_LATEST_PAGES_SQL},
items AS (
  SELECT w.start_id, w.page_no, CAST(json_extract(p.body, '$.results') AS JSON[]) AS r
  FROM walk w JOIN pages p USING (page_url))
SELECT start_id, CAST(page_no AS INTEGER) AS page_no, CAST(i + 1 AS INTEGER) AS item_no,
       json_extract_string(r[i + 1], '$.name') AS name,
       json_extract_string(r[i + 1], '$.url') AS url
FROM items, LATERAL (SELECT unnest(range(len(r))) AS i)
"""

FETCH_LATEST_DETAILS_SQL = f"""
WITH RECURSIVE {_LATEST_PAGES_SQL},
items AS (
  SELECT json_extract_string(x, '$.url') AS url
  FROM walk w JOIN pages p USING (page_url),
       LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.results') AS JSON[])) AS x)),
listed AS (SELECT url, count(*) AS n_listed FROM items GROUP BY url),
attempts AS (
  SELECT url, status, body, count(*) OVER (PARTITION BY url) AS n_attempts
  FROM entity_responses
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1)
SELECT l.url, l.n_listed, a.n_attempts, a.status, a.body
FROM listed l JOIN attempts a USING (url)
"""

LISTING_RECONCILIATION_SQL = f"""
WITH RECURSIVE {_LATEST_PAGES_SQL},
items AS (
  SELECT json_extract_string(x, '$.url') AS url
  FROM walk w JOIN pages p USING (page_url),
       LATERAL (SELECT unnest(CAST(json_extract(p.body, '$.results') AS JSON[])) AS x)),
listed AS (SELECT url, count(*) AS n_listed FROM items GROUP BY url),
attempts AS (
  SELECT url, status AS latest_status, count(*) OVER (PARTITION BY url) AS n_attempts
  FROM entity_responses
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
b AS (SELECT coalesce(l.url, a.url) AS url, coalesce(l.n_listed, 0) AS n_listed,
             coalesce(a.n_attempts, 0) AS n_attempts, a.latest_status,
             l.url IS NOT NULL AS is_listed, a.url IS NOT NULL AS is_fetched
      FROM listed l FULL OUTER JOIN attempts a ON l.url = a.url)
SELECT url, 'not_fetched' AS problem, n_listed, n_attempts, latest_status FROM b
  WHERE is_listed AND NOT is_fetched
UNION ALL SELECT url, 'not_listed', n_listed, n_attempts, latest_status FROM b WHERE NOT is_listed
UNION ALL SELECT url, 'listed_twice', n_listed, n_attempts, latest_status FROM b WHERE n_listed > 1
UNION ALL SELECT url, 'failed', n_listed, n_attempts, latest_status FROM b
  WHERE is_listed AND latest_status <> 200
"""

FETCH_ATTEMPT_SUMMARY_SQL = """
WITH a AS (
  SELECT 'listing' AS kind, page_url AS url, fetched_at, status, body FROM listing_pages
  UNION ALL
  SELECT 'detail', url, fetched_at, status, body FROM entity_responses),
m AS (SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY kind, url) AS is_final FROM a)
SELECT kind, status, is_final, count(*) AS n_attempts, count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE body IS NULL) AS n_null_body
FROM m GROUP BY kind, status, is_final
"""
