"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint bit is set if most of the text's word shingles have it set in their hash.
Documents are linked when their fingerprints differ in few bits, and grouped by links.

The fingerprint's bits are cut into ``radius + 3`` blocks.  Two fingerprints within the
radius agree on at least three whole blocks, so all links are found inside shards that
share three blocks.  Each shard is searched through a BK-tree: children hang on their
parent by integer Hamming distance, and a search follows only edges within the radius.
All queries of a shard walk down together, so each subtree is built and left once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from lakeforge.llm.components import connected_components
from lakeforge.session import cut_lineage

SHARED_BLOCKS = 3
_PART = 1 << 16


def simhash(data: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text in UTF-8; 0 if it has no words."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        ends, starts = [len(joined)], [0]
    else:
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts, ends = [0, *after.tolist()], (after[shingle - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for k in range(0, len(ends), _PART):
        hashes = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[k:k + _PART], ends[k:k + _PART])],
                          ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(ends)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column; NULL counts as empty."""
    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(data or b"", shingle) for data in texts.to_pylist()], pa.int64())

    return of(text.cast("binary"))


def block_masks(radius: int) -> list[int]:
    """Signed masks, each of three whole blocks; fingerprints within the radius agree under one."""
    n = radius + SHARED_BLOCKS
    bounds = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def tree_components(prints: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints (uint64) of one shard, the index of a root that each is linked to."""
    root = np.arange(len(prints))
    waiting = [(root.copy(), root.copy())]
    while waiting:
        subtree, queries = waiting.pop()
        parent, below = subtree[0], subtree[1:]
        distance = np.bitwise_count(prints[queries] ^ prints[parent]).astype(np.int16)
        met = np.unique(root[queries[distance <= radius]])
        if len(met) > 1 or (len(met) and met[0] != root[parent]):
            met = np.union1d(met, root[parent])
            root[np.isin(root, met)] = met[0]
        if len(below):
            edges = np.bitwise_count(prints[below] ^ prints[parent]).astype(np.int16)
            for edge in np.unique(edges):
                follow = queries[np.abs(distance - edge) <= radius]
                if len(follow):
                    waiting.append((below[edges == edge], follow))
    return root


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links to shard roots for rows (shard, agreed, print) sorted by shard and agreed bits."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(shard, agreed, prints):
        starts = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (agreed[1:] != agreed[:-1])])
        sizes = np.diff(np.r_[starts, len(shard)])
        first = np.repeat(prints[starts], sizes)
        near = (np.bitwise_count(first ^ prints) <= radius) & (first != prints)
        found = [(prints[near], first[near])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = prints[start:start + size]
            root = tree_components(own, radius)
            moved = root != np.arange(size)
            found.append((own[moved], own[root[moved]]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    held = None
    for batch in batches:
        rows = [np.asarray(batch.column(0)), np.asarray(batch.column(1)), np.asarray(batch.column(2)).view(np.uint64)]
        if not len(rows[0]):
            continue
        rows = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
        last = int(np.argmax(same))  # the last shard may go on in the next batch
        held = [x[last:] for x in rows]
        if last:
            yield links(*(x[:last] for x in rows))
    if held is not None:
        yield links(*held)


def near_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column ``print`` within the radius."""
    masks = F.explode(F.array(*(F.struct(F.lit(k).alias("shard"), F.col("print").bitwiseAND(F.lit(m)).alias("agreed"))
                                for k, m in enumerate(block_masks(radius)))))
    shards = (prints.select(masks.alias("s"), "print").select("s.shard", "s.agreed", "print")
              .repartition("shard", "agreed").sortWithinPartitions("shard", "agreed"))
    return shards.mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int, key: str, text: str) -> DataFrame:
    """Per row its id, text hash (``version``) and ``print``, and its group's ``root`` and ``component_id``."""
    prints = cut_lineage(docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"),
                                     fingerprint(F.col(text), shingle).alias("print")))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_prints(distinct.select("print"), radius))
    linked = distinct.join(roots.withColumnRenamed("node", "print"), "print")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    groups = linked.join(lowest, "root").select("print", "root", "lowest_id")
    # Stored, so that the last join reads both sides straight from a shuffle and Spark can split a common print.
    found = cut_lineage(distinct.join(groups, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), F.coalesce("lowest_id", "first_id").alias("component_id")))
    return prints.join(found, "print", "left")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document row its id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable by links; it is NULL
    only if all of them have NULL ids.  Texts without words share the fingerprint 0.
    """
    return _grouped(docs, shingle, radius, key, text).select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest id.

    A NULL id stays only where its group has no other.  Of rows with one id the text's hash
    decides, and of rows equal in both any one stays.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "version"))
    kept = (_grouped(docs, shingle, radius, key, text).groupBy("root").agg(first.alias("first"))
            .select(F.col("first.id").alias("_id"), F.col("first.version").alias("_version")).distinct())
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_version"))
    repeats = Window.partitionBy(key, "_hash").orderBy(key)
    return (docs.withColumn("_hash", F.xxhash64(text)).join(kept, same, "left_semi")
            .withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1").drop("_hash", "_repeat"))
