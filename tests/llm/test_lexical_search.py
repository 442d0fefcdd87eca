"""Ranked search against a plain-Python version on small rows built here."""

import math
import random
import re
from collections import Counter

from lakeforge.llm import lexical_search, queries
from lakeforge.sources.tables import read_source

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, top):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    lengths = {id(c): sum(c.values()) for _, c in counts}
    holding = Counter(term for _, c in counts for term in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            score, n = 0, lengths[id(c)]
            for term in TERM.findall((text or "").translate(LOWER)):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    length = 100 - 75 + 75 * n * n_docs // n_words
                    score += weight * (10 ** 9 * c[term] // (1000 * c[term] + 8 * length))
            if score:
                scored.append((-score, doc is not None, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def test_search_matches_a_plain_version(spark):
    rng = random.Random(5)
    known = ["ab", "b", "a1", "é", "ÉT", "x", "漢", "abc", "bc", "q"]

    def text(n):
        return "".join(rng.choice(known) + rng.choice([" ", ", ", "-", "_", "\x00", "\n"]) for _ in range(n))

    docs = [(k, text(rng.choice([0, 1, 5, 30]))) for k in range(60)]
    docs += [(k, docs[3 + k % 2][1] + "b") for k in range(60, 90)] + [(None, "ab b"), (None, None), (7, "Ab ab"), (7, "Ab ab")]
    docs += [(200, ""), (201, "b " * 50_000), (202, "." * 100_000)]
    items = [(k, text(6)) for k in range(12)] + [(50, "zzz"), (51, ""), (52, "AB ab ab")]
    frame = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in docs], "doc_id long, text string, rank int, score int, item string")
    wanted = spark.createDataFrame(items + [(99, None), (None, "ab"), items[0]], "item_id long, text string")
    expected = plain_search(docs, items, 4)
    for size in (1 << 20, 60):  # at once, and in several parts
        found = lexical_search.search(frame.repartition(5), wanted, top=4, max_item_bytes=size)
        assert sorted(map(tuple, found.collect())) == expected
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_best_documents_of_the_test_tables(spark, data_root):
    folder = f"{data_root}/odd"
    docs, items = ([tuple(r) for r in read_source(spark, folder, name).select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = queries.best_documents_per_item(spark, folder)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 10)
