"""A language model of bytes by context-tree weighting, and the probability it gives every text.

A byte is predicted from the ``depth`` bytes before it, as eight yes-or-no choices.  For each
choice there is a tree of contexts, from the empty one to the longest.  Every context has its
own Krichevsky-Trofimov estimate from the counts seen after it.  How much a context's estimate
weighs against those of the longer contexts below it follows from how well either would have
coded the training texts.  A context that training never saw has no say.

All counts come from the whole corpus, and contexts that end alike are weighed together; see
``gram_scores``, and ``blocks`` for how the results reach the texts.

The model sees a text as its words (runs of characters other than space and the controls tab to
carriage return, with A-Z in lower case), each followed by a space, and an end sign.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructType

from lakeforge.llm.blocks import BLOCK_BYTES, Codes, block_numbers, entries, numbers, one_row, runs, stored, with_entries, words_in

MAX_DEPTH = 6
_END = b"\n"
_SLICE = 1 << 18
_GRAM = 1 << 62


def gram_slices(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of every text together with the ``depth`` bytes before it, as one number; and its text's place.

    Before a text's first byte stand end signs.
    """
    pad = _END * depth
    data = np.frombuffer(b"".join(x for text in texts for x in (pad, text)), np.uint8)
    owners = np.full((len(texts), 2), -1, np.int32)
    owners[:, 1] = np.arange(len(texts))
    owner = np.repeat(owners.reshape(-1), [n for text in texts for n in (depth, len(text))])[depth:]
    for start in range(0, len(owner), _SLICE):
        own = owner[start:start + _SLICE]
        found = np.zeros(len(own), np.int64)
        for k in range(start, start + depth + 1):
            found = found << 8 | data[k:k + len(own)]
        yield own[own >= 0], found[own >= 0]


def _blocks_schema(key_type) -> StructType:
    schema = (StructType().add("block", LongType()).add("keys", ArrayType(key_type))
              .add("held_out", ArrayType(BooleanType())))
    for name in ("word", "word_n", "codes", "gram", "gram_n"):
        schema.add(name, BinaryType())
    return schema


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of several counts, sorted, and their sums."""
    found, n = (np.concatenate(x) for x in zip(*parts))
    distinct, place = np.unique(found, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct)).astype(np.int64)


class _Block:
    """Texts as word codes, and the training counts of their words and grams."""

    def __init__(self, depth: int):
        self.depth, self.known, self.size = depth, Codes({_END: 0}), 0
        self.keys, self.held_out, self.codes, self.grams = [], [], [], []
        self.waiting: dict[bool, list[bytes]] = {True: [], False: []}
        self.n_waiting = 0

    def add(self, key, held_out: bool, data: bytes) -> None:
        words = [*data.lower().split(), _END]
        self.keys.append(key)
        self.held_out.append(held_out)
        self.codes.append(self.known.of(words))
        self.waiting[held_out].append(b" ".join(words))
        self.size += len(data)
        self.n_waiting += len(data)
        if self.n_waiting > _SLICE:
            self.count()

    def count(self) -> None:
        for held_out, texts in self.waiting.items():
            for _, part in gram_slices(texts, self.depth):
                found, n = np.unique(part, return_counts=True)
                self.grams.append((found, n * (not held_out)))
                # Merged only once the new counts outnumber the merged ones, so that few merges sort them again.
                if sum(len(x) for x, _ in self.grams[1:]) > max(_SLICE, len(self.grams[0][0])):
                    self.grams = [_summed(self.grams)]
        self.waiting, self.n_waiting = {True: [], False: []}, 0

    def row(self, number: int, schema: pa.Schema) -> pa.RecordBatch:
        self.count()
        found, n = _summed(self.grams)
        word_n = np.zeros(len(self.known), np.int64)
        for held_out, codes in zip(self.held_out, self.codes):
            if not held_out:
                np.add.at(word_n, codes, 1)
        return one_row(schema, {
            "block": number, "keys": self.keys, "held_out": self.held_out, "word": list(self.known), "word_n": word_n,
            "codes": np.concatenate(self.codes), "gram": found, "gram_n": n})


def _text_blocks(docs: DataFrame, schema: StructType, depth: int, block_bytes: int) -> DataFrame:
    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free, block = block_numbers(), _Block(depth)
        for batch in batches:
            for key, held_out, data in zip(*batch.columns):
                block.add(key.as_py(), held_out.as_py(), data.as_py() or b"")
                if block.size > block_bytes:
                    yield block.row(next(free), to_arrow_schema(schema))
                    block = _Block(depth)
        if block.keys:
            yield block.row(next(free), to_arrow_schema(schema))

    return docs.mapInArrow(lay, schema)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Γ(x) for x > 0, by Stirling's series at x + 8."""
    y, steps = x + 8, np.prod([x + k for k in range(8)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(steps)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky and Trofimov's estimator gives a row of choices."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class _Level:
    """Contexts of one length, each with a choice (``nodes``, sorted): what was seen and how much it weighs."""
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_mix: np.ndarray
    weight: np.ndarray
    up: np.ndarray | None = None  # places in the next shorter level

    @classmethod
    def longest(cls, nodes, zeros, ones) -> _Level:
        return cls(nodes, zeros, ones, _log_estimate(zeros, ones), (zeros + ones > 0).astype(float))

    def shorter(self, size: int) -> _Level:
        """The level of contexts of ``size`` bytes, one less than this one's."""
        nodes, self.up = np.unique(self.nodes & (1 << 8 * size + 8) - 1, return_inverse=True)
        zeros, ones, below = (np.bincount(self.up, x, len(nodes)) for x in (self.zeros, self.ones, self.log_mix))
        own = _log_estimate(zeros, ones)
        weight = np.where(zeros + ones > 0, 1 / (1 + np.exp(np.minimum(below - own, 700))), 0)
        return _Level(nodes, zeros, ones, np.logaddexp(own, below) - np.log(2), weight)

    def mix(self, left: np.ndarray, mixed: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Adds this level to what the shorter contexts say.

        ``mixed`` is their part of the probability of a 1, ``left`` the weight of all longer ones, and
        ``one`` the probability if the longest context seen takes all that is left.
        """
        estimate = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return (left * (1 - self.weight), mixed + left * self.weight * estimate,
                np.where(self.zeros + self.ones > 0, mixed + left * estimate, one))


def _levels(longest: _Level, sizes: range) -> list[_Level]:
    levels = [longest]
    for size in sizes:
        levels.append(levels[-1].shorter(size))
    return levels


def _trees(gram: np.ndarray, n: np.ndarray, depth: int, split: int) -> tuple[list[_Level], np.ndarray, np.ndarray]:
    """Levels from ``depth`` to ``split`` bytes; and per gram the places and values of its last byte's eight choices."""
    context, byte, k = gram[:, None] & ~255, gram[:, None] & 255, np.arange(8)
    bits = byte >> 7 - k & 1
    nodes, place = np.unique(context + (1 << k) + (byte >> 8 - k), return_inverse=True)
    place = place.reshape(bits.shape)
    zeros, ones = (np.bincount(place.reshape(-1), (n[:, None] * x).reshape(-1), len(nodes)) for x in (1 - bits, bits))
    return _levels(_Level.longest(nodes, zeros, ones), range(depth - 1, split - 1, -1)), place, bits


def gram_scores(counts: DataFrame, depth: int) -> DataFrame:
    """``gram`` and ``value``, the log10 probability of its last byte after the others, from training counts ``n``.

    Long contexts are dealt out by their last bytes, up to three.  The short contexts above them are
    dealt out by choice: each of the 255 choices has its own tree, with 256^3 contexts at most.
    """
    split = min(depth, 3)
    ending = F.shiftright("gram", 8).bitwiseAND((1 << 8 * split) - 1)
    level, state = "node long, zeros double, ones double, log_mix double", "left double, mixed double, one double"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            top = _trees(rows["gram"].to_numpy(), rows["n"].to_numpy(), depth, split)[0][-1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (top.nodes, top.zeros, top.ones, top.log_mix)],
                                             ["node", "zeros", "ones", "log_mix"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            nodes, zeros, ones, log_mix = (rows[name].to_numpy() for name in ("node", "zeros", "ones", "log_mix"))
            levels = _levels(_Level(nodes, zeros, ones, log_mix, np.zeros(0)), range(split - 1, -1, -1))
            found = tuple(np.full(len(levels[-1].nodes), x) for x in (1.0, 0.0, 0.5))
            for shorter, longer in zip(levels[:0:-1], levels[-2::-1]):
                found = tuple(x[longer.up] for x in shorter.mix(*found))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (nodes, *found)], ["node", "left", "mixed", "one"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            own = rows.filter(pc.is_valid(rows["gram"]))
            above = rows.filter(pc.is_valid(rows["node"])).sort_by("node")
            gram = own["gram"].to_numpy()
            levels, place, bits = _trees(gram, own["n"].to_numpy(), depth, split)
            found = levels[-1].mix(*(above[name].to_numpy() for name in ("left", "mixed", "one")))
            for longer in levels[-2::-1]:
                found = longer.mix(*(x[longer.up] for x in found))
            one = found[2][place]
            value = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(value)], ["gram", "value"])

    grams = counts.select(ending.alias("ending"), "gram", "n")
    top = grams.repartition("ending").sortWithinPartitions("ending").mapInArrow(count, level)
    choice = F.col("node").bitwiseAND(255)
    above = (top.select(choice.alias("choice"), "*").repartition("choice").sortWithinPartitions("choice")
             .mapInArrow(weigh, f"node long, {state}"))
    both = grams.unionByName(above.withColumn("ending", F.shiftright("node", 8)), allowMissingColumns=True)
    return both.repartition("ending").sortWithinPartitions("ending").mapInArrow(score, "gram long, value double")


def _score_block(n_tokens: int, n_words: int, depth: int, schema: pa.Schema):
    """Scores a block's texts from its row and the values found for its entries.

    An entry is a gram, less ``_GRAM``, or the place of a word that other blocks' training texts have too.
    """
    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, held_out = (block[name].combine_chunks().values for name in ("keys", "held_out"))
        words, codes = words_in(block["word"]), numbers(block["codes"], kind=np.int32)
        counts, found = numbers(block["word_n"]).astype(float), found.sort_by("entry")  # grams come first
        entry, value = found["entry"].to_numpy(), found["value"].to_numpy()
        n_grams = np.searchsorted(entry, 0)
        counts[entry[n_grams:]] = value[n_grams:]
        known, gains = entry[:n_grams] + _GRAM, value[:n_grams]
        ends = np.flatnonzero(codes == 0) + 1
        starts = np.r_[0, ends[:-1]]
        scores, texts, first, size = np.zeros(len(ends)), [], 0, 0
        for k, (start, end) in enumerate(zip(starts, ends)):
            texts.append(b" ".join(map(words.__getitem__, codes[start:end].tolist())))
            size += len(texts[-1])
            if size > _SLICE or k == len(ends) - 1:
                for owner, part in gram_slices(texts, depth):
                    order = np.argsort(part)  # sorted grams are looked up several times as fast
                    scores[first:k + 1] += np.bincount(owner[order], gains[np.searchsorted(known, part[order])], len(texts))
                texts, first, size = [], k + 1, 0
        base = np.log10((counts + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        return pa.Table.from_arrays([
            keys, held_out, pa.array(ends - starts), pa.array(np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64)),
            pa.array(np.add.reduceat(base[codes], starts)), pa.array(scores)], schema=schema)

    return score


def text_probabilities(docs: DataFrame, held_out: Column, depth: int = 5, block_bytes: int = BLOCK_BYTES,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of those that are not ``held_out``.

    Returns the key, ``held_out``, ``n_tokens`` (the words and the end), ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score`` and ``score``.  ``score`` is the context-tree
    model's.  ``base_score`` is that of single words: with N training tokens of V kinds, one that
    occurs c times has probability (c + 0.5) / (N + 0.5 (V + 1)).

    A NULL text is empty and has the end only.  A NULL in ``held_out`` counts as false.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}")
    key_type = docs.schema[key].dataType
    source = docs.select(F.col(key), F.coalesce(held_out, F.lit(False)), F.col(text).cast("binary"))
    blocks = stored(_text_blocks(source, _blocks_schema(key_type), depth, block_bytes))

    own = Window.partitionBy("word")
    words = stored(entries(blocks.select("block", "word", "word_n"), "word", "word_n", words="word").select(
        "block", "place", F.sum("word_n").over(own).alias("n"), "word_n",
        (F.col("block") == F.min("block").over(own)).alias("first")))
    n_tokens, n_words = words.agg(F.coalesce(F.sum("word_n"), F.lit(0)), F.count_if(F.expr("first AND n > 0"))).first()

    grams = entries(blocks.select("block", "gram", "gram_n"), "gram", "gram_n")
    gains = gram_scores(stored(grams.groupBy("gram").agg(F.sum("gram_n").alias("n"))), depth)
    # A block knows the counts of words that only its own texts have.
    shared = words.where("n > word_n").select("block", F.col("place").cast("long").alias("entry"), F.col("n").cast("double").alias("value"))
    found = shared.union(
        grams.select("block", "gram").join(gains, "gram").select("block", F.col("gram") - _GRAM, "value"))
    schema = (StructType().add(key, key_type).add("held_out", BooleanType()).add("n_tokens", LongType())
              .add("n_known", LongType()).add("base_score", DoubleType()).add("score", DoubleType()))
    scored = with_entries(blocks.select("block", "keys", "held_out", "word", "word_n", "codes"), found,
                          _score_block(n_tokens, n_words, depth, to_arrow_schema(schema)), schema)
    return scored.select(key, "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
