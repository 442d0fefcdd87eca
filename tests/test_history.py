"""What a broken crawl must fetch again, on pages and fetches made up here."""

import datetime

from lakeforge.plans.history_jobs import chain_health_with_detail_failures


def test_broken_pages_and_failed_items(spark, tmp_path):
    early, late = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 2)

    def body(follow, *urls):
        items = ", ".join('{"name": "n", "url": "%s"}' % u for u in urls)
        return '{"next": %s, "results": [%s]}' % (f'"{follow}"' if follow else "null", items)

    pages = [("a", early, 200, body("b", "i1", "i2")), ("b", early, 200, body(None)), ("b", late, 503, None),
             ("c", early, 200, body("d", "i1")), ("d", early, 200, body("c", "i3", "i3")), ("e", early, 200, body(None, "i4")),
             ("f", early, 200, body("nowhere"))]
    fetches = [("i1", early, 200), ("i2", early, 200), ("i2", late, 500), ("i4", early, 500), ("i4", late, 200)]
    starts = [(1, "a", early), (2, "c", early), (3, "e", early), (4, "f", early)]
    for name, rows, schema in (
            ("recrawl_pages", pages, "page_url string, fetched_at timestamp, status int, body string"),
            ("recrawl_fetches", fetches, "url string, fetched_at timestamp, status int"),
            ("recrawl_starts", starts, "start_id long, start_url string, added_at timestamp")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in chain_health_with_detail_failures(spark, str(tmp_path)).collect()}
    assert got == {(1, "page", "b", 2, 503), (1, "item", "i2", 2, 500), (2, "page", "d", 1, 200), (2, "item", "i3", 0, None),
                   (4, "page", "nowhere", 0, None)}
