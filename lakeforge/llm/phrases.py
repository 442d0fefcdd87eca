"""Phrases whose words stand together more often than their parts would suggest.

Frequent words get numbers by frequency.  Pairs of neighbouring numbers are cells of a large
square, which is cut into tiles.  Common words share the first tiles, which are full enough to
count by direct address; the pairs of all other tiles are sorted.  Frequent pairs are
then ranked by frequency themselves, and two overlapping pairs, which make a phrase of three
words, are counted in the same way.  A phrase of which some part is rare is never counted.

A block's pairs are dealt out to buckets, as one row of packed numbers for each bucket.  A pair
is in the same bucket in every block, so the task of a bucket knows how often its pairs occur in all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from lakeforge.llm.blocks import (BLOCK_BYTES, Codes, block_numbers, entries, numbered, numbers, one_row, stored, with_entries)

TILE = 1 << 10
_PLAIN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
_PLAIN = _PLAIN[:65] + _PLAIN[97:123] + _PLAIN[91:]
BUCKET_PAIRS = 1 << 21


def _binary(schema: StructType, *names: str) -> StructType:
    for name in names:
        schema = schema.add(name, BinaryType())
    return schema


_WORDS = _binary(StructType().add("block", LongType()).add("lang", StringType()), "word", "n", "codes")
_PAIRS = _binary(StructType().add("block", LongType()).add("size", LongType()), "left", "right", "n", "codes")
_DEALT = _binary(StructType().add("bucket", LongType()).add("block", LongType()), "left", "right", "n", "steps")
#: Frequent pairs: with their counts ``n`` where ``block`` is NULL, else with the ``steps`` between their places in that block.
_FOUND = _binary(StructType().add("block", LongType()), "left", "right", "n", "steps")


def _word_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of (lang, text) rows.  Code 0 ends a piece; the word at place k has code k + 1.

    When the texts held are too large, the language with most of them becomes a block; the others wait for more.
    """
    free, schema = block_numbers(), to_arrow_schema(_WORDS)
    held: dict[str, tuple[Codes, list[np.ndarray]]] = {}
    sizes: Counter[str] = Counter()
    total = 0

    def block(lang):
        known, parts = held.pop(lang)
        codes = np.concatenate(parts)
        return one_row(schema, {"block": next(free), "lang": lang, "word": list(known)[1:], "codes": codes,
                                "n": np.bincount(codes, minlength=len(known))[1:]})

    for batch in batches:
        for lang, data in zip(*batch.columns):
            lang, data = lang.as_py(), data.as_py() or b""
            known, parts = held.setdefault(lang, (Codes({b"\n": 0, b"": 1}), []))
            codes = known.of(data.translate(_PLAIN).replace(b"\n", b" \n ").split(b" "))
            parts += [codes[codes != 1], np.zeros(1, np.int32)]
            sizes[lang] += len(data)
            total += len(data)
            if total > block_bytes:
                largest = max(sizes, key=sizes.__getitem__)
                total -= sizes.pop(largest)
                yield block(largest)
    for lang in list(held):
        yield block(lang)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs (two arrays), how often each occurs, and for every given pair its place among them."""
    tile = (left // TILE).astype(np.int64) << 32 | right // TILE
    order = np.argsort(tile, kind="stable")
    starts = np.flatnonzero(np.diff(tile[order], prepend=-1))
    sizes = np.diff(np.r_[starts, len(order)])
    full = sizes > TILE * TILE // 8
    place = np.empty(len(left), np.int32)
    found, counts, n = [], [], 0
    for start, size in zip(starts[full], sizes[full]):
        own = order[start:start + size]
        corner = np.array([left[own[0]], right[own[0]]]) // TILE * TILE
        cells = (left[own] - corner[0]) * TILE + right[own] - corner[1]
        dense = np.bincount(cells, minlength=TILE * TILE)
        met = np.flatnonzero(dense)
        place[own] = n + (np.cumsum(dense > 0) - 1)[cells]
        found.append((corner[0] + met // TILE, corner[1] + met % TILE))
        counts.append(dense[met])
        n += len(met)
    rest = order[np.repeat(~full, sizes)]
    pairs, back, times = np.unique(left[rest].astype(np.int64) << 32 | right[rest], return_inverse=True, return_counts=True)
    place[rest] = n + back
    found.append((pairs >> 32, pairs & 0xFFFFFFFF))
    return *(np.concatenate(x) for x in zip(*found)), np.concatenate([*counts, times]), place


def _joined(rows: pa.Table, name: str, use: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray:
    """The numbers of a binary column, those of all rows in one array; ``use`` is applied to each row's."""
    return np.concatenate([np.zeros(0, np.int64), *(use(numbers(rows[name], k)) for k in range(len(rows)))])


def _pair_block(block: pa.Table, known: pa.Table) -> pa.Table:
    """From a block and its frequent keys (words with their ids, or pairs of ids), the block of their neighbouring pairs."""
    codes = numbers(block["codes"], kind=np.int32)
    if "id" in known.column_names:
        place, ids = (known[name].to_numpy() for name in ("place", "id"))
    else:
        place = _joined(known, "steps", lambda steps: np.cumsum(steps))
        ids = _joined(known, "left") << 32 | _joined(known, "right")
    order = np.argsort(-np.bincount(codes, minlength=place.max(initial=0) + 2)[place + 1], kind="stable")
    rank = np.zeros(max(codes.max(initial=0), place.max(initial=0) + 1) + 1, np.int32)
    rank[place[order] + 1] = np.arange(1, len(ids) + 1)
    row = rank[codes]
    at = np.flatnonzero((row[:-1] > 0) & (row[1:] > 0))
    left, right, n, pair = count_pairs(row[at] - 1, row[at + 1] - 1)
    codes = np.zeros(max(len(row) - 1, 0), np.int32)
    codes[at] = pair + 1
    ids = ids[order]
    return pa.Table.from_batches([one_row(to_arrow_schema(_PAIRS), {
        "block": block["block"][0].as_py(), "size": len(n), "left": ids[left], "right": ids[right], "n": n, "codes": codes})])


def _deal(batches: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.RecordBatch]:
    """The pairs of blocks (block, left, right, n), dealt out to buckets."""
    schema = to_arrow_schema(_DEALT)
    for batch in batches:
        for k in range(batch.num_rows):
            left, right, n = (numbers(column, k) for column in batch.columns[1:])
            mixed = (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ right.astype(np.uint64)
            bucket = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(n_buckets)
            order = np.argsort(bucket, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
                yield one_row(schema, {"bucket": int(bucket[own[0]]), "block": batch["block"][k].as_py(), "left": left[own],
                                       "right": right[own], "n": n[own], "steps": np.diff(own, prepend=0)})


def _count_bucket(rows: pa.Table, least: int, with_places: bool) -> pa.Table:
    """The pairs of a bucket that occur ``least`` times or more in all blocks, and their places in each block if wanted."""
    left, right, n = (_joined(rows, name) for name in ("left", "right", "n"))
    order = np.lexsort((right, left))
    is_new = np.r_[True, (np.diff(left[order]) != 0) | (np.diff(right[order]) != 0)]
    first = np.flatnonzero(is_new)
    totals = np.add.reduceat(n[order], first)
    often, schema, none = totals >= least, to_arrow_schema(_FOUND), np.zeros(0, np.int64)
    kept = order[first[often]]
    found = [one_row(schema, {"block": None, "left": left[kept], "right": right[kept], "n": totals[often], "steps": none})]
    if with_places:
        stays = np.empty(len(order), bool)
        stays[order] = often[np.cumsum(is_new) - 1]
        start = 0
        for k, block in enumerate(rows["block"].to_pylist()):
            place = np.cumsum(numbers(rows["steps"], k))
            own = np.flatnonzero(stays[start:start + len(place)])
            if len(own):
                found.append(one_row(schema, {"block": block, "left": left[start + own], "right": right[start + own], "n": none,
                                              "steps": np.diff(place[own], prepend=0)}))
            start += len(place)
    return pa.Table.from_batches(found)


def _frequent_pairs(blocks: DataFrame, least: int, with_places: bool) -> DataFrame:
    """The pairs of all blocks that occur ``least`` times or more, as rows of packed numbers."""
    size = blocks.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_PAIRS + 1)
    dealt = blocks.select("block", "left", "right", "n").mapInArrow(partial(_deal, n_buckets=n_buckets), _DEALT)

    def count(rows: pa.Table) -> pa.Table:
        return _count_bucket(rows, least, with_places)

    return stored(dealt.groupBy("bucket").applyInArrow(count, _FOUND))


def _frequent(rows: DataFrame, key: list[str], least: int) -> DataFrame:
    """The rows whose key occurs ``least`` times or more in all, with that count ``a``; one row of each key is ``first``."""
    own = Window.partitionBy(*key)
    return stored(rows.withColumns({"a": F.sum("n").over(own), "first": F.col("block") == F.min("block").over(own)})
                  .where(F.col("a") >= least).drop("n"))


def _lowest_cut(n_words: int) -> Column:
    """The cut with the lowest score, the earliest of equal ones, as (score, k, l, r)."""
    def exact(name):
        return f"cast({name} as decimal(19, 0))"

    return F.array_min(F.array(*(F.struct(
        F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact(f'heads[{k - 1}]')} * {exact(f'tails[{n_words - k - 1}]')})")
        .alias("score"), F.lit(k).alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", n_words - k - 1).alias("r"))
        for k in range(1, n_words))))


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 block_bytes: int = BLOCK_BYTES, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs, with A-Z in lower case.  ``n`` counts a language's words; ``a`` is how often a
    phrase of two or three words occurs, overlaps included, at least ``least`` times.
    Cut in two, its parts occur ``l`` and ``r`` times, and score floor(10^6 a^2 / (l r)); the
    cut with the lowest score counts.  A phrase of two words goes if one of three holds it and
    occurs at least ``covered_percent`` percent as often.  Phrases rank by score, then ``a``,
    both descending, then by their bytes.

    A NULL text is empty; a NULL language counts as ``und``.
    """
    source = docs.select(F.coalesce(lang, F.lit("und")), F.col(text).cast("binary"))
    blocks = stored(source.mapInArrow(partial(_word_blocks, block_bytes=block_bytes), _WORDS))
    words = entries(blocks.drop("codes"), "word", "n", words="word").where("n > 0")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    places = _frequent(words, ["lang", "word"], least)
    known = numbered(places.where("first").select("lang", "word", "a"), F.desc("a"), "lang", "word")
    places = places.join(known.drop("a"), ["lang", "word"]).select("block", "place", "id")
    part = known.select("id", "lang", F.array(F.col("word").cast("string")).alias("words"),
                        F.array("a").alias("heads"), F.array("a").alias("tails"))
    levels = []
    for n_words in (2, 3):
        blocks = stored(with_entries(blocks.select("block", "codes"), places, _pair_block, _PAIRS))
        # A pair of words is known by both numbers, which stay far below 2^31.
        found = _frequent_pairs(blocks, least, with_places=n_words == 2)
        counted = entries(found.where("block IS NULL").select("left", "right", "n"), "left", "right", "n").select(
            (F.shiftleft("left", 32) + F.col("right")).alias("id"), "left", "right", F.col("n").alias("a"))
        left = part.select(F.col("id").alias("left"), "lang", F.col("words").alias("_words"), F.col("heads").alias("_heads"))
        right = part.select(F.col("id").alias("right"), F.col("words").alias("_last"), F.col("tails").alias("_tails"))
        part = stored(counted.join(left, "left").join(right, "right").select(
            "id", "lang", "left", "right", "a", F.concat("_words", F.slice("_last", -1, 1)).alias("words"),
            F.concat("_heads", F.array("a")).alias("heads"), F.concat("_tails", F.array("a")).alias("tails")))
        levels.append(part.withColumn("cut", _lowest_cut(n_words)))
        places = found.where("block IS NOT NULL").select("block", "left", "right", "steps")
    pairs, triples = levels
    cover = (triples.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("_longer"))
             .groupBy("id").agg(F.max("_longer").alias("_longer")))
    free = F.col("_longer").isNull() | (100 * F.col("_longer") < covered_percent * F.col("a"))
    phrases = pairs.join(cover, "id", "left").where(free).drop("_longer").unionByName(triples).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
