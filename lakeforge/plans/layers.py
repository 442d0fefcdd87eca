"""Reading the catalog's layers from a folder of input tables.

Every query of the library starts here: the raw layer is scanned with only
the columns a query needs, then flattened to silver and gold on the fly (one
narrow projection each, no shuffle), so Spark prunes columns and fuses the
whole chain into the first stage of each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators.documents import build_silver
from lakeforge.operators.gold import build_gold
from lakeforge.sources.tables import read_source


#: The tables of a data folder.
INPUTS = ("raw_lines", "crawl_starts", "listing_pages", "entity_responses", "score_requests")


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw layer: row_id, load_id, file_name, line_no, line."""
    return read_source(spark, root, "raw_lines")


def silver_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the raw layer with the raw row_id in front."""
    return build_silver(raw_lines(spark, root).select("row_id", "line"), keep=("row_id",))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of the raw layer (twelve columns, one row per line)."""
    return build_silver(raw_lines(spark, root).select("line"))


def gold_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Gold features and label with the raw row_id kept as key."""
    return build_gold(silver_keyed(spark, root), keep=("row_id",))


def gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold features and label (no key)."""
    return build_gold(silver(spark, root))


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests as received (the largest table)."""
    return read_source(spark, root, "score_requests")
