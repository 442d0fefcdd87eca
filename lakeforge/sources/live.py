"""Fetching listing chains and detail documents from a live API.

The fetching itself is a user-supplied callable ``fetch(url) -> (status, body)``
that runs inside Spark tasks (one HTTP session per task, created by
``fetch_factory``).  Results are fetch-attempt tables with the same columns
as staged responses (url, fetched_at, status, body), so every crawl operator
and the raw-layer load work on them unchanged.

Each listing chain is followed to its end by one task, since a page's ``next`` link is only
known after the page is fetched; all chains together take one Spark job.  A chain stops when
``next`` ends, when a page fails, or when it would revisit a page it already fetched.  An API
that is paged by offset needs no links: see :func:`offset_listing`.  Detail documents are
fetched in parallel tasks, each distinct URL once.  Task retries repeat requests, so ``fetch``
must be idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import cut_lineage
from lakeforge.sources.crawl import chain_pages, listed_items
from lakeforge.sources.fetching import Fetch, Limits, ask_again

ATTEMPT_SCHEMA = "url string, fetched_at timestamp, status int, body string"


def fetch_attempts(urls: DataFrame, fetch_factory: Callable[[], Fetch],
                   parallelism: int | None = None, url_col: str = "url") -> DataFrame:
    """One fetch attempt per row of ``urls``, made inside Spark tasks.

    ``fetch_factory`` is called once per task to build the fetch function
    (for example an HTTP session with timeouts); the number of partitions
    bounds concurrent requests.
    """
    spark = urls.sparkSession
    parallelism = parallelism or spark.sparkContext.defaultParallelism

    def run(batches):
        fetch = fetch_factory()
        for pdf in batches:
            rows = []
            for url in pdf[url_col]:
                status, body = fetch(url)
                rows.append((url, datetime.now(timezone.utc), int(status), body))
            yield pd.DataFrame(rows, columns=["url", "fetched_at", "status", "body"])

    return urls.select(url_col).repartition(parallelism).mapInPandas(run, ATTEMPT_SCHEMA)


def next_link(status: int | None, body: str | None) -> str | None:
    """The address after a listing page; None at the end of a chain and after a page without a list of items."""
    def unknown(name):
        raise ValueError(f"{name} is not JSON")

    try:
        page = json.loads(body or "", parse_constant=unknown) if status == 200 else None
    except ValueError:
        return None
    follow = page.get("next") if isinstance(page, dict) and isinstance(page.get("results"), list) else None
    return follow if isinstance(follow, str) and follow else None


def fetch_listing_chains(starts: DataFrame, fetch_factory: Callable[[], Fetch],
                         parallelism: int | None = None, limits: Limits = Limits()) -> DataFrame:
    """Follow every crawl start's chain live; returns the last attempt at each page.

    Output columns are those of staged listing pages: page_url, fetched_at, status, body.  A page
    that never answers has a NULL status.  Chains that share pages each request them.
    """
    def run(batches):
        fetch = fetch_factory()
        for pdf in batches:
            for url in pdf["start_url"]:
                seen = set()
                while url is not None and url not in seen:
                    seen.add(url)
                    _, _, status, body = ask_again(fetch, url, limits)
                    yield pd.DataFrame({"page_url": [url], "fetched_at": [datetime.now(timezone.utc)],
                                        "status": pd.array([status], "Int32"), "body": [body]})
                    url = next_link(status, body)

    parallelism = parallelism or starts.sparkSession.sparkContext.defaultParallelism
    pages = starts.select("start_url").distinct().repartition(parallelism).mapInPandas(
        run, ATTEMPT_SCHEMA.replace("url", "page_url"))
    # Materialised once, so later reads never repeat the requests.
    return cut_lineage(pages)


def offset_listing(spark: SparkSession, answer: Callable[[DataFrame], DataFrame], page_size: int,
                   probes: int = 32) -> DataFrame:
    """All items of an API that is paged by offset and doesn't tell its length.

    ``answer`` takes a table of ``page_offset`` values and returns the items on these pages, with
    their ``page_offset``; pages beyond the end have none.  The end is found by asking for pages
    1, 2, 4 and so on, and then for ``probes`` pages spread over the gap that is left, until it
    closes.  All other pages follow at once.  Each page with items is asked for once.
    """
    def pages(numbers: DataFrame) -> DataFrame:
        return cut_lineage(answer(numbers.select((F.col("id") * page_size).alias("page_offset"))))

    asked: list[int] = []
    found, last, end = [], -1, None
    while end is None or end - last > 1:
        if end is None:
            first = max(last, 0)
            tried = [0] * (last < 0) + [max(first, 1) << k for k in range(last > 0, probes)]
        else:
            step = max((end - last) // (probes + 1), 1)
            tried = list(range(last + 1, end, step))[:probes + 1]
        asked += tried
        found.append(pages(spark.createDataFrame([(n,) for n in tried], "id long")))
        full = {r[0] // page_size for r in found[-1].select("page_offset").distinct().collect()}
        last = max(full, default=last)
        end = min((n for n in tried if n > last), default=end)
    rest = spark.range(last + 1).join(F.broadcast(spark.createDataFrame([(n,) for n in asked], "id long")), "id", "left_anti")
    return reduce(DataFrame.unionByName, [*found, pages(rest)])


def fetch_details(listing_attempts: DataFrame, starts: DataFrame,
                  fetch_factory: Callable[[], Fetch],
                  parallelism: int | None = None) -> DataFrame:
    """Fetch every distinct URL listed on the chains' pages once, in parallel tasks."""
    items = listed_items(chain_pages(starts, listing_attempts))
    # Materialised once, so later reads never repeat the requests.
    return cut_lineage(fetch_attempts(items.select("url").distinct(), fetch_factory,
                                      parallelism))
