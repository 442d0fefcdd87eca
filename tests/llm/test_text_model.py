"""The byte and word models against plain-Python versions on small rows built here."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType

from lakeforge.llm import queries, text_model
from lakeforge.llm.blocks import numbers, words_in
from lakeforge.sources.tables import read_source


def log_estimate(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


class PlainTree:
    """Context-tree weighting with one dictionary of counts, evaluated by recursion."""

    def __init__(self, texts, depth):
        self.depth, self.counts, self.longer = depth, defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, node, bit in self.choices(text):
                for size in range(depth + 1):
                    short = context[depth - size:]
                    self.counts[short, node][bit] += 1
                    if size:
                        self.longer[short[1:], node].add(short)
        self.mixes = {}

    def choices(self, text):
        data = b"\n" * self.depth + text
        for k in range(self.depth, len(data)):
            for bit in range(8):
                yield data[k - self.depth:k], (bit, data[k] >> 8 - bit), data[k] >> 7 - bit & 1

    def below(self, context, node):
        return sum(self.log_mix(c, node) for c in self.longer[context, node])

    def log_mix(self, context, node):
        if (context, node) not in self.mixes:
            own = log_estimate(*self.counts[context, node])
            if len(context) < self.depth:
                below = self.below(context, node)
                own = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
            self.mixes[context, node] = own
        return self.mixes[context, node]

    def one(self, context, node, size=0):
        short = context[self.depth - size:]
        zeros, ones = self.counts[short, node]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if size == self.depth or not zeros + ones or not sum(self.counts[context[self.depth - size - 1:], node]):
            return estimate
        weight = 1 / (1 + math.exp(min(self.below(short, node) - log_estimate(zeros, ones), 700)))
        return weight * estimate + (1 - weight) * self.one(context, node, size + 1)

    def score(self, text):
        return sum(math.log10(self.one(c, node) if bit else 1 - self.one(c, node)) for c, node, bit in self.choices(text))


def plain_base(rows):
    """Per key: tokens, known tokens, training tokens and score of single words; rows are (key, held out, text)."""
    tokens = [(key, out, [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), None])
              for key, out, text in rows]
    counts = Counter(t for _, out, words in tokens if not out for t in words)
    total, kinds = sum(counts.values()), len(counts)
    return {key: (out, len(words), sum(counts[t] > 0 for t in words), total, pytest.approx(
        sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in words))) for key, out, words in tokens}


@pytest.mark.parametrize("depth", [1, 5])
def test_scores_match_a_plain_version(spark, depth):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["ab", "Ba ", "c\n", "é", " ", "the ", "\x00"]) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    texts += [None, "", " \n", "ab " * 3000, texts[0], "zz unseen 漢字"]
    rows = [(k, k % 4 == 3, t) for k, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, out boolean, text string, n int, word string")
    found = text_model.text_probabilities(frame.repartition(3), frame["out"], depth=depth, block_bytes=300)
    found = {r["doc_id"]: r for r in found.collect()}
    streams = {k: b" ".join([*(t or "").encode().lower().split(), b"\n"]) for k, _, t in rows}
    tree = PlainTree([streams[k] for k, out, _ in rows if not out], depth)
    for key, expected in plain_base(rows).items():
        assert tuple(found[key][1:6]) == expected
        assert found[key]["score"] == pytest.approx(tree.score(streams[key]), rel=1e-6)


def test_no_training_texts_and_no_texts(spark):
    frame = spark.createDataFrame([("a", "x y")], "doc_id string, text string")
    row = text_model.text_probabilities(frame, frame["text"].isNotNull(), depth=2).first()
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["score"] == pytest.approx(5 * 8 * math.log10(0.5))
    assert text_model.text_probabilities(frame.limit(0), frame["text"].isNull()).count() == 0


def test_probabilities_of_the_test_tables(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r["doc_id"], zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1, r["text"])
            for r in read_source(spark, folder, "documents").collect()]
    found = {r["doc_id"]: r for r in queries.text_probabilities(spark, folder).collect()}
    for key, expected in plain_base(rows).items():
        assert tuple(found[key][1:6]) == expected
    unseen = {key: r["score"] for key, r in found.items() if r["held_out"]}
    n_bytes = sum(len(text.encode()) for key, _, text in rows if key in unseen and text)
    assert -sum(unseen.values()) * math.log2(10) < 2.5 * n_bytes  # bits; a byte takes 8 without a model


def test_a_block_is_held_in_less_room_than_its_text():
    text = b"made up words for this test " * 20_000
    block = text_model._Block(5)
    block.add(1, False, text)
    row = block.row(0, to_arrow_schema(text_model._blocks_schema(LongType())))
    assert row.nbytes < len(text) / 4
    assert words_in(row["word"]) == [b"\n", b"made", b"up", b"words", b"for", b"this", b"test"]
    assert numbers(row["word_n"]).tolist() == [1] + [20_000] * 6
