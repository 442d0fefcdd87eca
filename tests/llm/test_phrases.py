"""Phrase mining against a plain-Python version on small rows built here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeforge.llm import phrases, queries
from lakeforge.llm.blocks import numbers, one_row
from lakeforge.sources.tables import read_source


def plain_collocations(rows, least=10, top=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 3, len(words)) + 1))
    found = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:])
                   if 100 * a >= 50 * counts[part]}
        rows = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, l, r = min((10 ** 6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, k + 1, p.decode(), -a, l, r, n[lang], -score)
                  for k, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(found)


def test_phrases_match_a_plain_version(spark):
    rng = random.Random(2)
    known = ["a", "B", "c", "é", "É", "漢字", "d\x00", "x\x85y", "e-e"]
    rows = [(rng.choice(["en", "fr", None]), "".join(
        rng.choice(known) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"]) for _ in range(60))) for _ in range(90)]
    rows += [("en", None), ("de", ""), ("en", "a " * 20_000), ("", "q r s. " * 12), ("en", " .,")] + [("fr", "z y x w z")] * 11
    frame = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "lang string, text string, n long, id int, word string")
    found = phrases.collocations(frame.repartition(3), block_bytes=2000)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows)
    assert sorted(map(tuple, phrases.collocations(frame, top=3).collect())) == plain_collocations(rows, top=3)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_full_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    rng = np.random.default_rng(1)
    left, right = (rng.zipf(1.3, 20_000) % 100 for _ in range(2))
    a, b, n, place = phrases.count_pairs(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert (a[place] == left).all() and (b[place] == right).all()


def test_rare_languages_wait_for_more_text():
    texts = pa.RecordBatch.from_pydict({"lang": [*["en"] * 9, "fr"] * 20, "text": [b"some words " * 9] * 200})
    blocks = list(phrases._word_blocks(iter([texts]), block_bytes=8000))
    assert [b["lang"][0].as_py() for b in blocks].count("fr") == 1 and len(blocks) <= 4


def test_pairs_travel_as_one_row_for_each_block_and_bucket():
    left, right = np.repeat(np.arange(1, 101), 50), np.tile(np.arange(1, 51), 100)
    schema = pa.schema([("block", pa.int64()), *((name, pa.binary()) for name in ("left", "right", "n"))])
    blocks = [one_row(schema, {"block": k, "left": left, "right": right, "n": np.full(5000, k + 1)}) for k in range(3)]
    dealt = pa.Table.from_batches(phrases._deal(iter(blocks), n_buckets=4))
    assert len(dealt) == 12
    own = dealt.filter(pc.equal(dealt["bucket"], 1))
    for least, n_rows in ((6, 4), (7, 1)):
        found = phrases._count_bucket(own, least, with_places=True)
        assert len(found) == n_rows
        assert (numbers(found["n"]) == 6).all() and len(numbers(found["n"])) == (least == 6) * len(numbers(own["n"]))


def test_phrases_of_the_test_tables(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in read_source(spark, folder, "documents").select("lang", "text").collect()]
    found = queries.frequent_phrases(spark, folder)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows)
