"""Ranked lexical search that scans the documents themselves; there is no document index.

The terms of all search items form one Aho-Corasick automaton, which every task holds.  Terms
and texts carry a space on either side, so the automaton finds whole terms only.  It counts all
items' terms in one pass over a text, and its outputs lead to the items that hold the term.

The documents are read twice: first to count how many hold each term, then to score them.
Each task keeps the best documents of every item, so little is shuffled.

A term is a run of ASCII letters and digits and of all other non-ASCII characters, with A-Z in
lower case.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

_TERM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_DOCUMENTS, _WORDS = -1, -2


@dataclass
class Terms:
    """The distinct terms of the items.

    ``items[starts[t]:starts[t + 1]]`` are the numbers of the items that hold term t, and
    ``times`` says how often each does.
    """
    terms: list[bytes]
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built once in every task.  Its characters are the bytes of the UTF-8 text."""
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", number)
        found.make_automaton()
        return found

    def count(self, data: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        """The text's number of terms, the item terms in it and how often each occurs."""
        plain = b" " + (data or b"").translate(_TERM) + b" "
        found = [number for _, number in self.automaton.iter(plain.decode("latin-1"))] if self.terms else []
        return len(plain.split()), *np.unique(np.array(found, np.int64), return_counts=True)


def terms_of(items: list[bytes]) -> Terms:
    places: dict[bytes, list[tuple[int, int]]] = {}
    for number, data in enumerate(items):
        for term, times in Counter(data.translate(_TERM).split()).items():
            places.setdefault(term, []).append((number, times))
    flat = np.array([place for found in places.values() for place in found], np.int64).reshape(-1, 2)
    return Terms(list(places), np.cumsum([0, *map(len, places.values())]), flat[:, 0], flat[:, 1])


def _statistics(docs: DataFrame, terms: Terms, text: str) -> dict[int, int]:
    """Per item term the number of documents that hold it; also that of documents with terms, and of their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(len(terms.terms), np.int64), 0, 0
        for batch in batches:
            for data in batch.column(0).to_pylist():
                n, found, _ = terms.count(data)
                holding[found] += 1
                documents, words = documents + (n > 0), words + n
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*met, _DOCUMENTS, _WORDS], pa.int64()),
                                          pa.array([*holding[met], documents, words], pa.int64())], ["term", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "term long, n long")
    return dict(counted.groupBy("term").agg(F.sum("n")).collect())


class _Best:
    """The ``top`` documents of each item, the higher score and then the lower id first."""

    def __init__(self, items: int, top: int):
        self.top, self.least, self.held = top, np.ones(items, np.int64), [[] for _ in range(items)]

    def add(self, scores: np.ndarray, doc) -> None:
        for item in np.flatnonzero(scores >= self.least):
            held = self.held[item]
            held.append((-int(scores[item]), doc is not None, doc))
            if len(held) >= 4 * self.top:
                self.cut(item)

    def cut(self, item: int) -> None:
        held = self.held[item] = sorted(self.held[item])[:self.top]
        if len(held) == self.top:
            self.least[item] = -held[-1][0]

    def rows(self) -> Iterator[tuple]:
        for item in range(len(self.held)):
            self.cut(item)
            yield from ((item, doc, -score) for score, _, doc in self.held[item])


def _scored(docs: DataFrame, terms: Terms, n_items: int, top: int, key: str, text: str) -> DataFrame:
    """``item`` (its number), ``key`` and ``score`` of each task's best documents."""
    known = _statistics(docs, terms, text)
    n_docs, n_words = known.get(_DOCUMENTS, 0), max(known.get(_WORDS, 0), 1)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * known.get(t, 0) + 1)))
                        for t in range(len(terms.terms))], np.int64)
    schema = StructType().add("item", LongType()).add(key, docs.schema[key].dataType).add("score", LongType())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(n_items, top)
        for batch in batches:
            for doc, data in zip(*(column.to_pylist() for column in batch.columns)):
                n, found, tf = terms.count(data)
                length = 25 + 75 * n * n_docs // n_words
                gains = weights[found] * (10 ** 9 * tf // (1000 * tf + 8 * length))
                sizes = terms.starts[found + 1] - terms.starts[found]
                places = np.arange(sizes.sum()) + np.repeat(terms.starts[found] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(n_items, np.int64)
                np.add.at(scores, terms.items[places], np.repeat(gains, sizes) * terms.times[places])
                best.add(scores, doc)
        rows = list(best.rows())
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(
            zip(*rows) if rows else ([], [], []), to_arrow_schema(schema))], schema=to_arrow_schema(schema))

    return docs.select(key, F.col(text).cast("binary")).mapInArrow(score, schema)


def search(docs: DataFrame, items: DataFrame, top: int = 10, max_item_bytes: int = 4 << 20, key: str = "doc_id",
           text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The ``top`` documents for every item: the item's key, ``rank`` (from 1), the document's key and ``score``.

    With N documents that hold terms, L terms in all of them, n in one document, and a term's
    number of documents df, its occurrences tf in the document and its weight
    w = floor(1000 ln((2N + 2) / (2df + 1))), a document scores the sum over the item's terms,
    repeats included, of w * (10^9 tf div (1000 tf + 8m)), where m = 25 + 75nN div L.
    Documents that score 0 are left out.  Equal scores rank by ascending key, NULL first.

    Texts that are NULL hold no terms.  Items without a key or text find nothing; several texts
    under one key are one item, and repeated rows count once.  Every task holds the terms of
    ``max_item_bytes`` of items; more items are searched in parts of about that size.
    """
    wanted = items.select(F.col(item_key).alias("item"), F.col(text).cast("binary").alias("data"))
    wanted = wanted.where("item IS NOT NULL AND data IS NOT NULL").distinct()
    n_parts = 1 + (wanted.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // max_item_bytes
    found = []
    for part in range(n_parts):
        texts: dict[object, bytes] = {}
        for item, data in wanted.where(F.pmod(F.xxhash64("item"), F.lit(n_parts)) == part).collect():
            texts[item] = texts.get(item, b"") + b" " + bytes(data)
        names = items.sparkSession.createDataFrame(
            list(enumerate(texts)), StructType().add("item", LongType()).add("_name", items.schema[item_key].dataType))
        scored = _scored(docs, terms_of(list(texts.values())), len(texts), top, key, text)
        order = Window.partitionBy("item").orderBy(F.desc("score"), key)
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(names), "item").select(
            F.col("_name").alias(item_key), "rank", key, "score"))
    return reduce(DataFrame.unionAll, found)
