"""Scoring-request validation and traffic reports, each a function of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import requests as rq
from lakeforge.plans import layers


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validity, per-field errors and coerced features of every request row."""
    return rq.validate_requests(layers.score_requests(spark, root))


def request_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Validation failures per field and kind."""
    return rq.request_error_summary(layers.score_requests(spark, root))


def client_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per stored client id: rows, distinct requests and invalid share."""
    return rq.client_error_rates(layers.score_requests(spark, root))


def client_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per normalised client with its share of the day."""
    return rq.client_daily_volume(layers.score_requests(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late and out-of-order arrivals per day of receipt."""
    return rq.late_arrival_report(layers.score_requests(spark, root))


def latency_percentiles_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delivery-latency percentiles per client."""
    return rq.latency_percentiles_by_client(layers.score_requests(spark, root))


def approx_daily_distinct_requests(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct request ids per day and client, with exact row counts."""
    return rq.approx_daily_distinct(layers.score_requests(spark, root))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    """The ten clients with the most distinct requests."""
    return rq.top_clients(layers.score_requests(spark, root))


# DuckDB statements of what some request reports return (tables as views).
TOP_CLIENTS_SQL = """
WITH k AS (SELECT lower(trim(client_id)) AS client_key, request_id FROM score_requests),
c AS (SELECT client_key, count(DISTINCT request_id) AS n_requests, count(*) AS n_rows
      FROM k GROUP BY client_key)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, client_key) AS INTEGER) AS place,
       client_key, n_requests, n_rows
FROM c ORDER BY n_requests DESC, client_key LIMIT 10
"""

CLIENT_DAILY_VOLUME_SQL = """
WITH k AS (SELECT lower(trim(client_id)) AS client_key,
                  CAST(timezone('UTC', sent_at) AS DATE) AS day, request_id
           FROM score_requests),
per_day AS (SELECT day, count(DISTINCT request_id) AS n_day FROM k GROUP BY day)
SELECT client_key, k.day, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) / max(n_day) AS share
FROM k JOIN per_day USING (day) GROUP BY client_key, k.day
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT epoch_us(sent_at) AS s, epoch_us(received_at) AS rcv,
         max(epoch_us(sent_at)) OVER (ORDER BY epoch_us(received_at)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM score_requests)
SELECT CAST(timezone('UTC', make_timestamp(rcv)) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE rcv - s > 3600000000) AS n_late,
       max(CAST(trunc((rcv - s) / 1000000.0) AS BIGINT)) AS max_delay_seconds,
       count(*) FILTER (WHERE s < prior) AS n_out_of_order
FROM r GROUP BY 1
"""

CLIENT_ERROR_RATES_ROWS_SQL = """
SELECT client_id, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests
FROM score_requests GROUP BY client_id
"""
