"""Packing tokenised documents into fixed-length training sequences.

Documents become token ids, those longer than a sequence are cut, and the pieces are
packed by best-fit decreasing: longest first, each into the open sequence with the least
room that still holds it.  A segment tree over remaining capacities finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeforge.session import cut_lineage

#: Words whose ids a worker process remembers (some 200 MB); it starts anew beyond.
CACHED_WORDS = 1_000_000
_ROWS = 1_000
_LETTER = "a-z\u00df-\u00f6\u00f8-\u00ff"


class WordIds(dict):
    """Token ids of words, as bytes of little-endian 32-bit numbers, found on first use.

    Right for byte-level tokenizers that lower-case, drop white space and split words by
    the usual pattern for contractions, letters, single digits and other signs.  Text of
    ASCII and Latin-1 letters is split here and goes straight to the merge table, which is
    several times as fast; other words take the tokenizer's whole way.
    """

    plain = re.compile("[ \n!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*")
    letters = re.compile(f"[{_LETTER}]+")
    parts = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[0-9]|[^{_LETTER}0-9 \n]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges, as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xdf, 0x100)}

    def split(self, text: str) -> list[str] | None:
        """The parts that get ids of their own, or None if only the tokenizer can tell."""
        return self.parts.findall(text.lower()) if self.plain.fullmatch(text) and "<|" not in text else None

    def __missing__(self, word: str) -> bytes:
        parts = [word] if self.letters.fullmatch(word) else self.split(word)
        if parts is None:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif parts == [word]:
            ids = array("I", [token.id for token in self.merges.tokenize(word.translate(self.as_bytes))]).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, parts))
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        parts = self.split(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ") if parts is None else parts))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """One for each worker process, whose later tasks find the words of earlier ones."""
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int,
                 key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut each document's ids plus ``end_id`` into pieces of at most ``length`` tokens.

    Per piece: the key, ``piece`` from 0, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids`` (little-endian 32-bit numbers).  A NULL or empty text is the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    names = ["piece int", "start long", "length long", "ids_crc32 long", *["ids binary"] * with_ids]
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(definition)
        end = array("I", [end_id]).tobytes()
        for batch in (b.slice(k, _ROWS) for b in batches for k in range(0, b.num_rows, _ROWS)):
            found, at = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = words.of_text(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start:start + 4 * length]
                    at.append(row)
                    found.append((piece, start // 4, len(part) // 4, zlib.crc32(part), part)[:len(names)])
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int32())), *(pa.array(c, t) for c, t in zip(zip(*found), types))],
                names=[key, *(n.split()[0] for n in names)])

    return rows.mapInArrow(pieces, f"`{key}` {rows.schema[0].dataType.simpleString()}, {', '.join(names)}")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for each length, given in decreasing order and at most ``capacity``.

    Leaf ``r`` of the tree counts the open bins with room ``r``; an inner node adds up its leaves.
    """
    width = 1 << capacity.bit_length()
    tree, open_bins = [0] * (2 * width), [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        node = width + length
        if not tree[node]:  # climb until a right-hand neighbour has an open bin, then go down its left side
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < width:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
        if node > 1:
            room = node - width
            chosen = open_bins[room].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins.append(chosen)
        offsets.append(capacity - room)
        left = room - length
        if left:
            open_bins[left].append(chosen)
            node = width + left
            while node:
                tree[node] += 1
                node >>= 1
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack(pieces: DataFrame, capacity: int, rows_per_task: int = 250_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Tasks pack about ``rows_per_task`` pieces each, which bounds their memory; every task
    leaves at most a few sequences part-filled.
    """
    pieces = cut_lineage(pieces)
    tasks = -(-pieces.count() // rows_per_task)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        rows = rows.sort_by([("length", "descending"), *((c, "ascending") for c in rows.column_names if c != "length")])
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 32
        yield from rows.append_column("sequence_id", pa.array(bins)).append_column("offset", pa.array(offsets)).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(max(1, tasks)).mapInArrow(packed, f"{schema}, sequence_id long, offset long")
