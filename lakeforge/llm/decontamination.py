"""Finding benchmark passages in training documents with a positional inverted index.

The index is divided by documents: each task stores, for its block of documents, the sorted
positions of every benchmark term.  A benchmark phrase is looked up by starting from the
positions of its rarest term in the block and intersecting them, shifted by the terms'
distance, with the positions of the next rarest.  Postings never cross the network.

A word is a run of ASCII letters and digits and of all other non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeforge.session import cut_lineage

_WORD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_GAP = 64
_BLOCK_BYTES = 32 << 20


def words_of(data: bytes) -> list[bytes]:
    return data.translate(_WORD).split()


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of term numbers, padded with -1, and the items that hold each."""
    terms: dict[bytes, int]
    rows: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str, bytes]], window: int) -> Phrases:
    """All runs of ``window`` words of the items; a shorter item is one phrase, one without words none."""
    terms: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, data in items:
        ids = [terms.setdefault(word, len(terms)) for word in words_of(data)]
        for k in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[k:k + window]), set()).add(item)
    rows = np.full((len(found), window), -1, np.int32)
    for row, phrase in zip(rows, found):
        row[:len(phrase)] = phrase
    return Phrases(terms, rows, [sorted(x) for x in found.values()])


class PositionalIndex:
    """The sorted positions of each term in a block of documents laid end to end with gaps."""

    def __init__(self, texts: list[bytes], terms: dict[bytes, int]):
        parts, self.lengths = [], np.zeros(len(texts), np.int64)
        for k, data in enumerate(texts):
            words = words_of(data)
            self.lengths[k] = len(words)
            parts.append(np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words)))
        self.starts = np.cumsum(self.lengths + _GAP) - self.lengths
        known = [np.flatnonzero(part >= 0) for part in parts]
        found = np.concatenate([part[k] for part, k in zip(parts, known)])
        order = np.argsort(found, kind="stable")
        self.positions = np.concatenate([k + s for k, s in zip(known, self.starts)])[order]
        self.counts = np.bincount(found, minlength=len(terms) + 1)
        self.bounds = np.r_[0, np.cumsum(self.counts)]

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.bounds[term]:self.bounds[term + 1]]

    def search(self, phrase: np.ndarray, slop: int = 0) -> np.ndarray:
        """Places where the phrase begins, each term at most ``slop`` words from its place."""
        order = np.argsort(self.counts[phrase], kind="stable")
        places = self.postings(phrase[order[0]]) - order[0]
        for k in order[1:]:
            if not len(places):
                break
            positions = self.postings(phrase[k])
            at = np.searchsorted(positions, places + (k - slop))
            nearest = positions[np.minimum(at, len(positions) - 1)]
            places = places[np.abs(nearest - places - k) <= slop]
        return places


def _matches(texts: list[bytes], phrases: Phrases, slop: int) -> list[dict]:
    """Per document its number of words, the runs of covered words, and the items found."""
    index = PositionalIndex(texts, phrases.terms)
    steps = np.zeros(int(index.starts[-1] + index.lengths[-1]) + _GAP, np.int32)
    found = [{"n_words": int(n), "runs": [], "items": set(), "near_items": set()} for n in index.lengths]

    def documents(places):
        return (found[max(k, 0)] for k in np.unique(np.searchsorted(index.starts, places, side="right") - 1))

    there = np.where(phrases.rows >= 0, index.counts[phrases.rows], 1).min(axis=1) > 0
    for row in np.flatnonzero(there):
        phrase = phrases.rows[row][phrases.rows[row] >= 0]
        near = index.search(phrase, slop)
        if len(near):
            for doc in documents(near + slop):
                doc["near_items"].update(phrases.items[row])
            exact = index.search(phrase)
            np.add.at(steps, exact, 1)
            np.add.at(steps, exact + len(phrase), -1)
            for doc in documents(exact):
                doc["items"].update(phrases.items[row])
    covered = np.diff(np.r_[0, np.cumsum(steps) > 0, 0].astype(np.int8))
    for start, end in zip(np.flatnonzero(covered > 0), np.flatnonzero(covered < 0)):
        doc = np.searchsorted(index.starts, start, side="right") - 1
        found[doc]["runs"].append({"start": int(start - index.starts[doc]), "end": int(end - index.starts[doc])})
    return found


_FOUND = StructType().add("n_words", "long").add(
    "runs", ArrayType(StructType().add("start", "long").add("end", "long"))).add(
    "items", ArrayType(StringType())).add("near_items", ArrayType(StringType()))


def _finder(phrases: Phrases, slop: int):
    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found, block, size = [], [], 0
        for data in texts.to_pylist():
            block.append(data or b"")
            size += len(block[-1])
            if size > _BLOCK_BYTES:
                found += _matches(block, phrases, slop)
                block, size = [], 0
        found += _matches(block, phrases, slop) if block else []
        for doc in found:
            doc["items"], doc["near_items"] = sorted(doc["items"]), sorted(doc["near_items"])
        return pa.array(found, to_arrow_type(_FOUND))

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2,
                  max_benchmark_bytes: int = 64 << 20, text: str = "text", item_key: str = "item_id") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``near_items``.

    ``n_hit`` counts the words inside any phrase of ``window`` benchmark words; ``items`` are
    the benchmark items found, as sorted strings, and ``near_items`` those with a phrase whose
    terms all lie within ``slop`` words of their places.  NULL texts have no words; benchmark
    rows with a NULL key or text are left out.

    A benchmark larger than ``max_benchmark_bytes`` is searched in parts of about that size,
    one pass over the documents each, so what the tasks are sent stays bounded.
    """
    wanted = benchmark.select(F.col(item_key).cast("string").alias("item"), F.col(text).cast("binary").alias("data"))
    wanted = wanted.where("item IS NOT NULL AND data IS NOT NULL")
    size = wanted.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n_parts = 1 + size // max_benchmark_bytes
    docs = docs.withColumn("_found", F.array().cast(ArrayType(_FOUND)))
    for part in range(n_parts):
        rows = wanted.where(F.pmod(F.xxhash64("item", "data"), F.lit(n_parts)) == part).collect()
        find = _finder(phrases_of([(row["item"], bytes(row["data"])) for row in rows], window), slop)
        if part:
            docs = cut_lineage(docs)
        docs = docs.withColumn("_found", F.concat("_found", F.array(find(F.col(text).cast("binary")))))
    places = F.flatten(F.transform(F.flatten("_found.runs"), lambda run: F.sequence(run["start"], run["end"] - 1)))
    return docs.withColumns({
        "n_words": F.get("_found.n_words", F.lit(0)),
        "n_hit": F.size(F.array_distinct(places)).cast("long"),
        "items": F.array_sort(F.array_distinct(F.flatten("_found.items"))),
        "near_items": F.array_sort(F.array_distinct(F.flatten("_found.near_items")))}).drop("_found")
