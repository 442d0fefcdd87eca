import json
import time
from collections import Counter

import pandas as pd
import pytest

from lakeforge.sources import live
from lakeforge.sources.fetching import Limits, fetch_logged

# A made-up API: listing pages and detail documents by URL.
API = {
    "L1": (200, json.dumps({"next": "L2", "results": [{"name": "a", "url": "D1"},
                                                     {"name": "b", "url": "D2"}]})),
    "L2": (200, json.dumps({"next": "L3", "results": []})),
    "L3": (200, json.dumps({"next": None, "results": [{"name": "a", "url": "D1"}]})),
    "M1": (200, json.dumps({"next": "M2", "results": [{"name": "c", "url": "D3"}]})),
    "M2": (200, json.dumps({"next": "M1", "results": []})),
    "D1": (200, json.dumps({"id": 1, "name": "a"})),
    "D2": (200, json.dumps({"id": 2, "name": "b"})),
    "D3": (200, json.dumps({"id": 3, "name": "c"})),
}


def fake_fetch_factory():
    def fetch(url):
        return API.get(url, (404, None))
    return fetch


def test_each_chain_is_followed_by_one_task_and_requests_each_page_once(spark, tmp_path):
    def counting():
        def fetch(url):
            with open(tmp_path / "requests", "a") as file:
                file.write(f"{url}\n")
            return API.get(url, (404, None))
        return fetch

    starts = spark.createDataFrame([(1, "L1"), (2, "M1"), (3, "gone")], "start_id bigint, start_url string")
    pages = live.fetch_listing_chains(starts, counting, parallelism=3, limits=Limits(tries=1))
    assert {r.page_url: r.status for r in pages.collect()} == {"L1": 200, "L2": 200, "L3": 200, "M1": 200, "M2": 200, "gone": 404}
    assert sorted((tmp_path / "requests").read_text().split()) == ["L1", "L2", "L3", "M1", "M2", "gone"]


def test_next_links():
    assert live.next_link(200, '{"results": [], "next": "b"}') == "b"
    for body in (None, "", "[]", '{"next": "b"}', '{"results": [], "next": ""}', '{"results": [], "next": "b", "x": NaN}'):
        assert live.next_link(200, body) is None
    assert live.next_link(500, '{"results": [], "next": "b"}') is None


@pytest.mark.parametrize("n_items", [0, 1, 4, 5, 81, 330])
def test_offset_listing_asks_for_each_page_once(spark, tmp_path, n_items):
    """A made-up API of ``n_items`` items, five to a page."""
    log = tmp_path / "requests"

    def ask(batches):
        for pdf in batches:
            with open(log, "a") as file:
                file.writelines(f"{x}\n" for x in pdf["page_offset"])
            yield pd.DataFrame([(x, k) for x in pdf["page_offset"] for k in range(x, min(x + 5, n_items))],
                               columns=["page_offset", "item"]).astype("int64")

    found = live.offset_listing(spark, lambda offsets: offsets.mapInPandas(ask, "page_offset long, item long"), 5, probes=4)
    assert sorted(r["item"] for r in found.collect()) == list(range(n_items))
    asked = [int(x) for x in log.read_text().split() if int(x) < n_items]
    assert sorted(asked) == list(range(0, n_items, 5))


def test_fetches_end_repeat_and_resume(spark, tmp_path):
    """Made-up addresses: one hangs, one fails at first, one always fails, one breaks the connection."""
    def factory():
        asked = Counter()

        def fetch(url):
            with open(tmp_path / "requests", "a") as file:
                file.write(f"{url}\n")
            asked[url] += 1
            if url == "hangs":
                time.sleep(60)
            if url == "breaks":
                raise ConnectionError("reset")
            return (200 if url.startswith("good") or url == "late" and asked[url] == 2 else 503), url.upper()
        return fetch

    urls = [(u,) for u in ("good1", "good1", "late", "fails", "hangs", "breaks", None)]
    limits, log = Limits(seconds=1.0, tries=2, wait=0.01), str(tmp_path / "log")
    found = fetch_logged(spark.createDataFrame(urls, "url string"), factory, log, limits, batch_rows=2)
    want = {("good1", 1, "ok", 200, "GOOD1"), ("late", 2, "ok", 200, "LATE"), ("fails", 2, "failed", 503, "FAILS"),
            ("hangs", 2, "timed_out", None, None), ("breaks", 2, "failed", None, "ConnectionError: reset")}
    assert set(map(tuple, found.collect())) == want
    more = spark.createDataFrame([*urls, ("good2",)], "url string")
    (tmp_path / "requests").unlink()
    assert fetch_logged(more, factory, log, limits).count() == 6
    assert (tmp_path / "requests").read_text() == "good2\n"
    assert fetch_logged(more.limit(0), factory, str(tmp_path / "none")).count() == 0
