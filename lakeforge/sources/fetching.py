"""Requests to an unreliable source: time limits, repeats, and a log that a restart goes on from.

A ``fetch`` function takes one request (usually a URL) and returns a status and a body.  It is
made by a ``fetch_factory`` inside every task, for example around one HTTP session, and runs in
several threads at once.
"""

from __future__ import annotations

import queue
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.tables import path_exists

Fetch = Callable[[str], tuple[int, "str | None"]]
LOG_SCHEMA = "url string, n_requests int, outcome string, status int, body string"


@dataclass(frozen=True)
class Limits:
    """How patient a task is with its source.

    A request ends after ``seconds``, answered or not.  One that fails is repeated until there
    were ``tries`` requests, after ``wait`` seconds and then twice as long each time.  A task
    has ``at_once`` requests open.
    """
    seconds: float = 30.0
    tries: int = 2
    wait: float = 1.0
    at_once: int = 8


def ask(fetch: Fetch, request: str, seconds: float) -> tuple[str, int | None, str | None]:
    """Outcome ('ok', 'failed' or 'timed_out'), status and body of one request.

    A request that hangs is left to a thread of its own, which ends with the process.  An
    exception of ``fetch`` counts as a failure without a status.
    """
    answers: queue.SimpleQueue = queue.SimpleQueue()

    def run():
        try:
            answers.put(fetch(request))
        except Exception as error:
            answers.put((None, f"{type(error).__name__}: {error}"))

    threading.Thread(target=run, daemon=True).start()
    try:
        status, body = answers.get(timeout=seconds)
    except queue.Empty:
        return "timed_out", None, None
    return "ok" if status == 200 else "failed", status, body


def ask_again(fetch: Fetch, request: str, limits: Limits) -> tuple[int, str, int | None, str | None]:
    """Number of requests made, and what :func:`ask` says of the last one."""
    for n in range(1, limits.tries + 1):
        answer = ask(fetch, request, limits.seconds)
        if answer[0] == "ok" or n == limits.tries:
            return n, *answer
        time.sleep(limits.wait * 2 ** (n - 1))
    raise ValueError("tries must be at least 1")


def fetch_all(requests: DataFrame, fetch_factory: Callable[[], Fetch], limits: Limits = Limits()) -> DataFrame:
    """One row (``LOG_SCHEMA``) for every row of ``requests``: its ``url``, and what its ``request`` brought.

    Without a column ``request`` the URL itself is requested.  Bad addresses don't fail the job.
    """
    def run(batches):
        fetch = fetch_factory()
        with ThreadPoolExecutor(limits.at_once) as pool:
            for pdf in batches:
                found = pool.map(lambda request: ask_again(fetch, request, limits), pdf["request"])
                rows = [(url, *answer) for url, answer in zip(pdf["url"], found)]
                yield pd.DataFrame(rows, columns=["url", "n_requests", "outcome", "status", "body"]).astype(
                    {"status": "Int32"})

    request = F.col("request" if "request" in requests.columns else "url")
    return requests.select("url", request.alias("request")).mapInPandas(run, LOG_SCHEMA)


def fetch_logged(requests: DataFrame, fetch_factory: Callable[[], Fetch], log: str, limits: Limits = Limits(),
                 batch_rows: int = 100_000, parallelism: int | None = None) -> DataFrame:
    """:func:`fetch_all` for every distinct ``url``, with a log that makes a restart cheap.

    Requests are made in batches of about ``batch_rows``, and every finished batch is added to
    the Parquet folder ``log``.  Started again after a stop, only URLs that the log lacks are
    requested.  Rows with a NULL URL are ignored.
    """
    spark = requests.sparkSession
    wanted = requests.where("url IS NOT NULL").dropDuplicates(["url"])

    def missing() -> DataFrame:
        if not path_exists(spark, log):
            return wanted
        return wanted.join(spark.read.schema(LOG_SCHEMA).parquet(log).select("url"), "url", "left_anti")

    n_batches = -(-missing().count() // batch_rows)
    for number in range(n_batches):
        batch = missing().where(F.pmod(F.xxhash64("url"), F.lit(n_batches)) == number)
        spread = batch.repartition(parallelism or spark.sparkContext.defaultParallelism)
        fetch_all(spread, fetch_factory, limits).write.mode("append").parquet(log)
    if not path_exists(spark, log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(log).join(wanted.select("url"), "url", "left_semi")
