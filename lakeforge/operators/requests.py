"""Scoring-request validation and traffic reports.

The request log is the largest table and one client sends about a tenth of
it, so every report is a hash aggregation with partial aggregation before the
shuffle (distinct counts are planned by Spark as a two-level aggregation on
(group, request_id)), and nothing is ever grouped into one task per client.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.requests import (field_inputs, field_kinds, parse_body,
                                           validation_columns)
from lakeforge.functions.text import client_key
from lakeforge.spec import REQUEST_FIELDS

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def validate(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at"),
             fields: tuple[str, ...] = REQUEST_FIELDS) -> DataFrame:
    """``keep`` columns plus valid, errors, problems and the coerced fields.

    The body is parsed once into a generator's output, so filters on the
    derived columns are not pushed below the parse.
    """
    parsed = requests.select(*keep, F.inline(F.array(F.struct(
        parse_body(F.col("body"), fields).alias("_parsed")))))
    inputs = parsed.select(*keep, *field_inputs(F.col("_parsed"), fields))
    kinds = inputs.select(*keep, *field_kinds(fields))
    return kinds.select(*keep, *validation_columns(fields))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request row: validity, failing field names and the eight DOUBLE values."""
    return validate(requests.select("request_id", "received_at", "body")).drop("problems")


def request_error_summary(requests: DataFrame) -> DataFrame:
    """Validation failures per field and failure kind."""
    checked = validate(requests.select("body"), keep=())
    return (checked.select(F.explode("problems").alias("p"))
                   .groupBy(F.col("p.field").alias("field"), F.col("p.kind").alias("kind"))
                   .agg(F.count(F.lit(1)).alias("n_rows")))


def client_error_rates(requests: DataFrame) -> DataFrame:
    """Per stored client id: rows, distinct request ids, invalid rows and their share."""
    checked = validate(requests.select("client_id", "request_id", "body"),
                       keep=("client_id", "request_id"))
    return (checked.groupBy("client_id")
                   .agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct("request_id").alias("n_requests"),
                        F.count_if(~F.col("valid")).alias("n_invalid"))
                   .withColumn("invalid_share", F.col("n_invalid") / F.col("n_rows")))


def client_daily_volume(requests: DataFrame) -> DataFrame:
    """Daily rows and distinct requests per normalised client, with the day's share."""
    keyed = requests.select(client_key(F.col("client_id")).alias("client_key"),
                            utc_date(F.col("sent_at")).alias("day"), "request_id")
    per_client = keyed.groupBy("client_key", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("request_id").alias("n_requests"))
    per_day = keyed.groupBy("day").agg(F.count_distinct("request_id").alias("_day_requests"))
    return (per_client.join(per_day, "day")
                      .select("client_key", "day", "n_rows", "n_requests",
                              (F.col("n_requests") / F.col("_day_requests")).alias("share")))


def exclusive_prefix_max(df: DataFrame, order_col: str, value_col: str,
                         out_col: str = "prefix_max", n_ranges: int | None = None) -> DataFrame:
    """Add the max of ``value_col`` over all rows with a strictly smaller ``order_col``.

    A global running maximum without a single-task window: range bounds on
    ``order_col`` come from a bounded quantile sketch, each row's range is a
    deterministic function of its key (equal keys share a range), each
    range's maximum is aggregated, the exclusive prefix over the few ranges is
    taken on that small table, and a window inside each range adds the
    running maximum of strictly earlier keys.  ``order_col`` must be numeric.
    """
    spark = df.sparkSession
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = df.agg(F.percentile_approx(order_col, probs, 10_000).alias("q")).first().q or []
    bounds = sorted(set(bounds))
    # Binary search over the bounds (keys equal to a bound go right).
    splits = [-float("inf"), *[float(b) for b in bounds], float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(
        df.withColumn("_key", F.col(order_col).cast("double"))).drop("_key")
    range_max = ranged.groupBy("_range").agg(F.max(value_col).alias("_rmax"))
    before = range_max.withColumn("_before", F.max("_rmax").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).select(
        "_range", "_before")
    inside = F.max(value_col).over(Window.partitionBy("_range").orderBy(order_col)
                                   .rangeBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(before), "_range")
                  .withColumn(out_col, F.greatest(inside, F.col("_before")))
                  .drop("_range", "_before"))


def late_arrival_report(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of receipt: rows, late rows, largest delay and out-of-order rows."""
    rows = requests.select(F.unix_micros("sent_at").alias("sent_us"),
                           F.unix_micros("received_at").alias("recv_us"))
    marked = exclusive_prefix_max(rows, "recv_us", "sent_us", "_prior_sent")
    delay = F.col("recv_us") - F.col("sent_us")
    return (marked.groupBy(utc_date(F.timestamp_micros("recv_us")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_if(delay > late_after_seconds * 1_000_000).alias("n_late"),
                       F.max((delay / 1_000_000).cast("bigint")).alias("max_delay_seconds"),
                       F.count_if(F.col("sent_us") < F.col("_prior_sent"))
                        .alias("n_out_of_order")))


def latency_percentiles_by_client(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 delivery latency (ms) per stored client id.

    ``percentile_approx`` keeps a bounded sketch per client (rank error at
    most n/accuracy), merged across tasks, so a hot client costs no more
    memory than any other.
    """
    latency = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1000.0
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    return (requests.groupBy("client_id")
                    .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
                    .select("client_id", "n_rows", F.col("_q")[0].alias("p50_ms"),
                            F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms")))


def approx_daily_distinct(requests: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per UTC day of receipt and client key: exact rows, HyperLogLog distinct ids.

    The DataSketches HLL sketch keeps at most 2^lg_config_k slots per group
    (relative error about 1.6% at 12), merges across tasks, and counts small
    groups exactly from its coupon list.
    """
    keyed = requests.select(utc_date(F.col("received_at")).alias("day"),
                            client_key(F.col("client_id")).alias("client_key"), "request_id")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("request_id", lg_config_k))
    return (keyed.groupBy("day", "client_key")
                 .agg(F.count(F.lit(1)).alias("n_rows"), estimate.alias("_approx"))
                 .select("day", "client_key", "n_rows",
                         F.least("_approx", "n_rows").alias("approx_requests")))


def top_clients(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` client keys by distinct requests (ties by key)."""
    per_key = (requests.select(client_key(F.col("client_id")).alias("client_key"), "request_id")
                       .groupBy("client_key")
                       .agg(F.count_distinct("request_id").alias("n_requests"),
                            F.count(F.lit(1)).alias("n_rows")))
    top = per_key.orderBy(F.col("n_requests").desc(), F.col("client_key").asc()).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(F.col("n_requests").desc(),
                                                          F.col("client_key").asc()))
                       .cast("int").alias("place"), "client_key", "n_requests", "n_rows")


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request id: its earliest arrival (ties: smallest body, NULL first,
    then smallest client id, then earliest sent_at)."""
    cols = ["request_id", "client_id", "sent_at", "received_at", "body"]
    order = F.struct("received_at", F.col("body").isNotNull().alias("filled"), "body", "client_id", "sent_at")
    return (requests.select(*cols)
                    .groupBy("request_id")
                    .agg(F.min(order).alias("_f"))
                    .select("request_id", *[f"_f.{c}" for c in cols[1:]]))
