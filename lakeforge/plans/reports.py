"""Reports over the raw layer, silver and gold, each a function of a data folder.

Each function takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import documents, profiles, quality
from lakeforge.plans import layers
from lakeforge.session import work_path
from lakeforge.sources.tables import publish, read_merged, read_published


def raw_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines and files per load id of the landed raw layer."""
    return quality.raw_load_summary(layers.raw_lines(spark, root))


def infer_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """Nested schema of the landed documents as (path, type, n_docs) rows."""
    return quality.infer_raw_schema(layers.raw_lines(spark, root).select("line"))


def table_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Field paths, types and filled rows of the landed Parquet tables and of silver and gold.

    Shows which columns a change in the crawl or in the flattening added, retyped or left empty.
    """
    tables = {name: read_merged(spark, f"{root.rstrip('/')}/{name}.parquet") for name in layers.INPUTS}
    tables |= {"silver": layers.silver(spark, root), "gold": layers.gold(spark, root)}
    return reduce(DataFrame.unionByName, (
        quality.table_schema(df).select(F.lit(name).alias("table"), "*") for name, df in tables.items()))


def parse_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines read with the fixed nested schema, flagged when malformed."""
    return documents.parse_raw_lines(layers.raw_lines(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level document fields with their frequency and NULL counts."""
    return quality.schema_drift_report(layers.raw_lines(spark, root).select("line"))


def stat_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stat key spelling found in the stats lists."""
    return quality.stat_key_inventory(layers.raw_lines(spark, root).select("row_id", "line"))


def extract_stats(spark: SparkSession, root: str) -> DataFrame:
    """The six stat columns of every raw line."""
    return documents.extract_stats(layers.raw_lines(spark, root).select("row_id", "line"))


def extract_types(spark: SparkSession, root: str) -> DataFrame:
    """First and second category of every raw line."""
    return documents.extract_types(layers.raw_lines(spark, root).select("row_id", "line"))


def quarantine_strict_violations(spark: SparkSession, root: str) -> DataFrame:
    """Write lines rejected by strict extraction, with reasons, to the quarantine table.

    The strict silver table (lines without problems) is published next to it.
    """
    raw = layers.raw_lines(spark, root).select("row_id", "line")
    publish(quality.quarantine_violations(raw), work_path(spark, "quarantine"))
    publish(quality.strict_silver(raw), work_path(spark, "silver_strict"))
    return read_published(spark, work_path(spark, "quarantine"))


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-load quality profile of the raw layer."""
    return quality.raw_quality_report(layers.raw_lines(spark, root).select("load_id", "line"))


def duplicate_entity_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids landed on more than one line and whether the copies agree."""
    return quality.duplicate_entity_report(layers.raw_lines(spark, root).select("line"))


def name_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Names that collide after normalisation across distinct ids."""
    return quality.name_collision_report(layers.silver(spark, root))


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the raw layer into silver and publish it, replacing the previous one."""
    publish(layers.silver(spark, root), work_path(spark, "silver"))
    return read_published(spark, work_path(spark, "silver"))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build gold from silver and publish it, replacing the previous one."""
    publish(layers.gold(spark, root), work_path(spark, "gold"))
    return read_published(spark, work_path(spark, "gold"))


def build_gold_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Gold with the raw row id kept as key."""
    return layers.gold_keyed(spark, root)


def class_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per primary type: complete creatures and their mean features."""
    return profiles.class_profile(layers.gold(spark, root))


def type_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Creatures per (primary, secondary) category pair."""
    return profiles.type_pair_counts(layers.silver(spark, root))


def stat_summary_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, mean and deviation of every measure per primary type."""
    return profiles.stat_summary_by_type(layers.silver(spark, root))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of gold features."""
    return profiles.feature_correlations(layers.gold(spark, root))


def top_entities_by_total_stat(spark: SparkSession, root: str) -> DataFrame:
    """Per primary type, the five creatures with the highest stat total."""
    return profiles.top_entities_by_total(layers.silver_keyed(spark, root))


# DuckDB statements of what some reports return, over the input tables as views.
# They restate the flattening with DuckDB's JSON functions (lists are 1-based).
def silver_sql(source: str, keys: str, line: str = "line") -> str:
    """DuckDB statement flattening ``line`` of relation ``source`` into silver columns,
    keeping the ``keys`` columns in front."""
    stat = ("CAST(json_extract(list_filter(st, lambda x: json_extract_string(x, '$.stat.name') "
            "= '{key}')[1], '$.base_stat') AS BIGINT) AS {col}")
    stats = ",\n       ".join(stat.format(key=k, col=c) for k, c in (
        ("hp", "hp"), ("attack", "attack"), ("defense", "defense"),
        ("special-attack", "special_attack"), ("special-defense", "special_defense"),
        ("speed", "speed")))
    return f"""
WITH parsed AS (
  SELECT {keys},
         CASE WHEN json_valid({line}) AND json_type(CAST({line} AS JSON)) = 'OBJECT'
              THEN CAST({line} AS JSON) END AS j
  FROM {source}),
stats AS (
  SELECT *, CAST(json_extract(j, '$.stats') AS JSON[]) AS st FROM parsed)
SELECT {keys},
       CAST(json_extract(j, '$.id') AS INTEGER) AS id,
       json_extract_string(j, '$.name') AS name,
       {stats},
       json_extract_string(j, '$.types[0].type.name') AS primary_type,
       json_extract_string(j, '$.types[1].type.name') AS secondary_type,
       CAST(json_extract(j, '$.height') AS BIGINT) AS height,
       CAST(json_extract(j, '$.weight') AS BIGINT) AS weight
FROM stats
"""


SILVER_FROM_RAW_SQL = silver_sql("raw_lines", "row_id, load_id")

GOLD_FROM_RAW_SQL = f"""
SELECT row_id, CAST(hp AS DOUBLE) AS hp, CAST(attack AS DOUBLE) AS attack,
       CAST(defense AS DOUBLE) AS defense, CAST(special_attack AS DOUBLE) AS special_attack,
       CAST(special_defense AS DOUBLE) AS special_defense, CAST(speed AS DOUBLE) AS speed,
       CAST(height AS DOUBLE) AS height, CAST(weight AS DOUBLE) AS weight, primary_type
FROM ({SILVER_FROM_RAW_SQL}) s
WHERE hp IS NOT NULL AND attack IS NOT NULL AND defense IS NOT NULL
  AND special_attack IS NOT NULL AND special_defense IS NOT NULL AND speed IS NOT NULL
  AND height IS NOT NULL AND weight IS NOT NULL AND primary_type IS NOT NULL
"""

RAW_LOAD_SUMMARY_SQL = """
SELECT load_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
FROM raw_lines GROUP BY load_id
"""

EXTRACT_TYPES_SQL = f"""
SELECT row_id, primary_type, secondary_type FROM ({SILVER_FROM_RAW_SQL}) s
"""

EXTRACT_STATS_SQL = f"""
SELECT row_id, hp, attack, defense, special_attack, special_defense, speed
FROM ({SILVER_FROM_RAW_SQL}) s
"""

BUILD_SILVER_SQL = f"""
SELECT id, name, hp, attack, defense, special_attack, special_defense, speed, primary_type,
       secondary_type, height, weight FROM ({SILVER_FROM_RAW_SQL}) s
"""

BUILD_GOLD_SQL = f"""
SELECT hp, attack, defense, special_attack, special_defense, speed, height, weight,
       primary_type FROM ({GOLD_FROM_RAW_SQL}) g
"""

BUILD_GOLD_KEYED_SQL = GOLD_FROM_RAW_SQL

CLASS_PROFILE_SQL = f"""
SELECT primary_type AS label, count(*) AS n_rows, avg(hp) AS mean_hp,
       avg(attack) AS mean_attack, avg(defense) AS mean_defense,
       avg(special_attack) AS mean_special_attack, avg(special_defense) AS mean_special_defense,
       avg(speed) AS mean_speed, avg(height) AS mean_height, avg(weight) AS mean_weight
FROM ({GOLD_FROM_RAW_SQL}) g GROUP BY primary_type
"""

TYPE_PAIR_COUNTS_SQL = f"""
SELECT primary_type, secondary_type, count(*) AS n_rows
FROM ({SILVER_FROM_RAW_SQL}) s GROUP BY primary_type, secondary_type
"""

STAT_SUMMARY_BY_TYPE_SQL = f"""
WITH s AS ({SILVER_FROM_RAW_SQL}),
long AS (
  SELECT primary_type, m.measure, m.v FROM s,
  LATERAL (VALUES ('hp', CAST(hp AS DOUBLE)), ('attack', CAST(attack AS DOUBLE)),
                  ('defense', CAST(defense AS DOUBLE)),
                  ('special_attack', CAST(special_attack AS DOUBLE)),
                  ('special_defense', CAST(special_defense AS DOUBLE)),
                  ('speed', CAST(speed AS DOUBLE)), ('height', CAST(height AS DOUBLE)),
                  ('weight', CAST(weight AS DOUBLE))) AS m(measure, v)
  WHERE primary_type IS NOT NULL)
SELECT primary_type, measure, count(v) AS n, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean, stddev_pop(v) AS stddev
FROM long GROUP BY primary_type, measure
"""

TOP_ENTITIES_BY_TOTAL_STAT_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_FROM_RAW_SQL}) x
           WHERE id IS NOT NULL AND primary_type IS NOT NULL AND hp IS NOT NULL
             AND attack IS NOT NULL AND defense IS NOT NULL AND special_attack IS NOT NULL
             AND special_defense IS NOT NULL AND speed IS NOT NULL),
latest AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1),
ranked AS (
  SELECT primary_type, id, name,
         hp + attack + defense + special_attack + special_defense + speed AS total,
         row_number() OVER (PARTITION BY primary_type
                            ORDER BY hp + attack + defense + special_attack + special_defense + speed DESC, id) AS place
  FROM latest)
SELECT primary_type, CAST(place AS INTEGER) AS place, id, name, CAST(total AS BIGINT) AS total
FROM ranked WHERE place <= 5
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH g AS ({GOLD_FROM_RAW_SQL}),
long AS (
  SELECT row_id, m.i, m.f, m.v FROM g,
  LATERAL (VALUES (1, 'hp', hp), (2, 'attack', attack), (3, 'defense', defense),
                  (4, 'special_attack', special_attack), (5, 'special_defense', special_defense),
                  (6, 'speed', speed), (7, 'height', height), (8, 'weight', weight)) AS m(i, f, v))
SELECT a.f AS feature_a, b.f AS feature_b,
       CASE WHEN stddev_pop(a.v) > 0 AND stddev_pop(b.v) > 0 THEN corr(a.v, b.v) END AS corr
FROM long a JOIN long b ON a.row_id = b.row_id AND a.i < b.i
GROUP BY a.f, b.f
"""

_VALID_DOC = ("CASE WHEN json_valid(line) THEN json_type(CAST(line AS JSON)) = 'OBJECT' "
              "ELSE false END")

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH k AS (
  SELECT line, unnest(json_keys(line)) AS field FROM raw_lines WHERE {_VALID_DOC})
SELECT field, count(*) AS n_docs,
       count(*) FILTER (WHERE json_type(line, '$."' || field || '"') = 'NULL') AS n_null,
       field IN ('id', 'name', 'height', 'weight', 'stats', 'types') AS expected
FROM k GROUP BY field
"""

STAT_KEY_INVENTORY_SQL = f"""
WITH docs AS (
  SELECT row_id, CAST(json_extract(line, '$.stats') AS JSON[]) AS st
  FROM raw_lines WHERE {_VALID_DOC}),
e AS (SELECT row_id, json_extract_string(x, '$.stat.name') AS stat_name
      FROM docs, LATERAL (SELECT unnest(st) AS x) WHERE len(st) > 0),
per AS (SELECT row_id, stat_name, count(*) AS n FROM e GROUP BY row_id, stat_name)
SELECT stat_name, CAST(sum(n) AS BIGINT) AS n_entries, count(*) AS n_docs,
       count(*) FILTER (WHERE n > 1) AS n_docs_repeated,
       coalesce(stat_name IN ('hp', 'attack', 'defense', 'special-attack', 'special-defense',
                              'speed'), false) AS known
FROM per GROUP BY stat_name
"""

DUPLICATE_ENTITY_REPORT_SQL = f"""
WITH s AS (SELECT * FROM ({silver_sql("raw_lines", "row_id, line")}) x WHERE id IS NOT NULL)
SELECT CAST(id AS BIGINT) AS id, count(*) AS n_lines, count(DISTINCT line) AS n_texts,
       count(DISTINCT ROW(id, name, hp, attack, defense, special_attack, special_defense, speed,
                          primary_type, secondary_type, height, weight)) AS n_versions
FROM s GROUP BY id HAVING count(*) >= 2
"""

RAW_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT *, {_VALID_DOC} AS ok FROM ({silver_sql("raw_lines", "row_id, load_id, line")}) x),
f AS (
  SELECT *,
         CASE WHEN ok THEN json_type(line, '$.stats') END AS stats_type,
         CASE WHEN ok THEN coalesce(json_array_length(json_extract(line, '$.types')), 0) END
           AS n_types
  FROM s)
SELECT load_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT ok) AS n_malformed,
       count(*) FILTER (WHERE ok AND id IS NULL) AS n_null_id,
       count(*) FILTER (WHERE ok AND name IS NULL) AS n_null_name,
       count(*) FILTER (WHERE stats_type IS NULL OR stats_type = 'NULL') AS n_no_stats,
       count(*) FILTER (WHERE n_types IS NULL OR n_types = 0) AS n_no_types,
       count(*) FILTER (WHERE ok AND (hp IS NULL OR attack IS NULL OR defense IS NULL
                        OR special_attack IS NULL OR special_defense IS NULL OR speed IS NULL
                        OR height IS NULL OR weight IS NULL OR primary_type IS NULL))
         AS n_incomplete,
       count(*) - count(DISTINCT line) AS n_repeated
FROM f GROUP BY load_id
"""
