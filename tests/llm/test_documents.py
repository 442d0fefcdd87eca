"""Document operators on small rows built here, against plain-Python versions."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeforge.llm import (automaton, decontamination, line_dedup, packing, passage_dedup, personal_data, quality_model,
                           quality_rules, secret_scan, simhash, text_stats, web_archive)
from lakeforge.llm.components import connected_components

SCHEMA = "doc_id long, text string, id string, version int, lines string, component_id long, n_words string"


def rows_of(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1, "y", 7, "z") for i, t in zip(ids, texts)], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n)]


# --- quality -------------------------------------------------------------------------------------

def brute_statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for k in range(len(found) - 7):
        windows.setdefault(tuple(found[k:k + 8]), []).append(k)
    repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_text_statistics_match_brute_force(spark):
    base = " ".join(words(30, 1))
    texts = [None, "", " \n\t", "é ü\x0b漢字 #*", f"{base}\n{base}\n\n{base} x", "a " * 5000, "\n".join(["same"] * 40),
             "x" * 300_000, base.replace(" ", "\x85")]
    got = {r["doc_id"]: r["s"] for r in rows_of(spark, texts).select(
        "doc_id", text_stats.statistics("text").alias("s")).collect()}
    for k, text in enumerate(texts):
        assert tuple(got[k][name] for name in text_stats.COUNTS) == brute_statistics(text), k


def test_rules_find_a_planted_conjunction_and_spark_agrees(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame(rng.random((3000, 3)), columns=["a", "b", "c"])
    bad = ((table.a > 0.7) & (table.b <= 0.4)).to_numpy()
    rules = quality_rules.learn_rules(table, bad)
    new = pd.DataFrame(rng.random((2000, 3)), columns=["a", "b", "c"])
    rejected = np.any([rule.covers(new) for rule in rules], axis=0)
    assert (rejected == ((new.a > 0.7) & (new.b <= 0.4))).mean() > 0.97
    fired = spark.createDataFrame(new).select(quality_rules.fired_rule(rules).alias("r")).toPandas()["r"]
    assert (fired.notna().to_numpy() == rejected).all()


@pytest.mark.parametrize("bad", [[], [False] * 9, [True] * 9])
def test_rules_without_two_classes_reject_nothing(spark, bad):
    rules = quality_rules.learn_rules(pd.DataFrame({"a": np.arange(len(bad), dtype=float)}), np.array(bad, bool))
    assert rules == []
    assert spark.range(1).select(quality_rules.fired_rule(rules).alias("r")).first()["r"] is None


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(4)
    x = [rng.random(6000) for _ in range(3)]
    good = (x[0] > 0.5) ^ (x[1] > 0.5)
    model = quality_model.fit(("a", "b", "c"), [c[:4000] for c in x], good[:4000], pair_bins=32)
    held = model.score([c[4000:] for c in x])
    assert ((held > 0.5) == good[4000:]).mean() > 0.95
    assert {0, 1} in [{i, j} for i, j, _ in model.pairs]


def test_additive_model_without_two_classes_is_constant():
    for good in ([], [1, 1, 1]):
        model = quality_model.fit(("a",), [np.arange(len(good), dtype=float)], np.array(good))
        scores = model.score([np.array([-5.0, 0.0, 9.0])])
        assert len(set(scores)) == 1 and 0 < scores[0] < 1


def test_labelled_statistics_bound_and_odd_labels(spark):
    docs = rows_of(spark, ["a b", "c", None, "d", "d"], [1, 2, 3, None, 1])
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (3, 1), (None, 1), (9, 1)], "doc_id long, quality int")
    got = text_stats.labelled_statistics(docs, labels, "quality", 10)
    assert got["quality"].tolist() == [0, 1]
    assert len(text_stats.labelled_statistics(docs, labels, "quality", 1)) <= 1


# --- spans ---------------------------------------------------------------------------------------

def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    d = [int(c) for c in number[::-1]]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15)}
SECRETS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}


def brute_spans(text, rules):
    return sorted((m.start(), k, m.end()) for k, (pattern, ok) in enumerate(rules.values())
                  for m in re.finditer(pattern, text or "") if ok(m))


def made_up(parts, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


# All numbers, addresses and credentials below are made up for the tests.
PERSONAL_PARTS = ["a", "b.c", "@", "x@y.example", "_", "-", ".", " ", "+", "1", "10.0.0.1", "255", "300", "4111 1111 1111 1111",
                  "4111111111111112", "+1 (415) 555-0100", "é", "漢", "\n", "(", ")", "0000"]
SECRET_PARTS = ["token", "PassWord", "secret", "api_key", "apikey", "=", ":", " ", "\"", "'", "abcdefgh", "0123456789abcdef",
                "AKIA", "ABCDEFGH1234", "é", "漢", "\n", ".", "x"]


def test_personal_data_matches_python_patterns(spark):
    texts = [None, "", *made_up(PERSONAL_PARTS, 1500, 5), "a@b" + ".c" * 20_000, "a" * 200_000, "1 " * 50_000, "+1" + " " * 100_000]
    found = personal_data.find_personal_data(rows_of(spark, texts)).select("doc_id", "personal_data", "id").collect()
    assert len(found) == len(texts)
    for row in found:
        own = [(s["start"], s["rank"], s["end"]) for s in row["personal_data"] if s["kind"] in PERSONAL]
        assert own == brute_spans(texts[row["doc_id"]], PERSONAL), texts[row["doc_id"]][:200]


def test_checksums_and_context_add_spans(spark):
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE89 3704 0044 0532 0130 01 now",
             "social security 123-45-6789", "part 123-45-6789"]
    found = personal_data.find_personal_data(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert [[s["kind"] for s in row["personal_data"]] for row in found] == [["iban"], [], ["ssn"], []]


def test_account_numbers_are_found_beside_other_codes(spark):
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES9121000418450200051332", "DE89 3704 0044 0532 0130 00",
               "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"{before}{number}{after}" for number in numbers for before in ("", "é VAT BE0123456789 ", "AT12 ")
             for after in ("", " BIC KRED", " 12", " A 1", " BE68 5390 0754 7034 EUR")]
    found = personal_data.find_personal_data(rows_of(spark, texts)).collect()
    for row in found:
        text = texts[row["doc_id"]]
        want = sorted({m.span() for n in numbers for m in re.finditer(n, text)})
        assert [(s["start"], s["end"]) for s in row["personal_data"] if s["kind"] == "iban"] == want, text


def test_context_reaches_past_neighbouring_numbers(spark):
    far = "x" * 40
    texts = ["SSN 123-45-6789, 234-56-7890", "é 123-45-6789, 234-56-7890 (SSN)", f"SSN 123-45-6789 {far} 234-56-7890"]
    found = personal_data.find_personal_data(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[k][s["start"]:s["end"]] for s in row["personal_data"]] for k, row in enumerate(found)] == [
        ["123-45-6789", "234-56-7890"], ["123-45-6789", "234-56-7890"], ["123-45-6789"]]


def test_secrets_match_python_patterns(spark):
    texts = [None, "", *made_up(SECRET_PARTS, 3000, 6), "f" * 100_000, "token" + " " * 100_000]
    found = rows_of(spark, texts).select("doc_id", secret_scan.secrets(F.col("text")).alias("s")).collect()
    for row in found:
        own = [(s["start"], s["rank"], s["end"]) for s in row["s"] if s["kind"] in SECRETS]
        assert own == brute_spans(texts[row["doc_id"]], SECRETS), texts[row["doc_id"]][:200]


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[a-c]{2,3}d", "(?i:ab)+c", "a[^b]c", r"a\.b\x20?", "x{2}|x{4}"])
def test_automaton_finds_the_longest_match(pattern):
    own = automaton.compile_patterns([automaton.parse(pattern)], anywhere=False)
    rng = random.Random(7)
    for _ in range(400):
        text = "".join(rng.choices("abcdeABx. ", k=8))
        ends = [e for e in range(9) if re.fullmatch(pattern, text[:e])]
        assert max(own.longest(text.encode(), 0), 0) == max(ends, default=0)


# --- web archives --------------------------------------------------------------------------------

def test_web_archives_round_trip(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb" * 9
    pages = [None, "", "short", "short", "é" * 200, "é" * 200, tricky, tricky, "long " * 30_000, tricky * 900, "WARC/1.1\r\n" * 20]
    ids = [5, 6, 7, 8, 20, 10, 11, None, 12, 13, 14]
    urls = ["http://e.example/\r\nx: y", None, *["u"] * 9]
    web_archive.write_archives(spark.createDataFrame(list(zip(ids, urls, pages)), "page_id long, url string, html string"),
                               f"{tmp_path}/archive", segment_bytes=1000)
    got = {r["page_id"] and int(r["page_id"]): r for r in web_archive.read_archives(spark, f"{tmp_path}/archive").collect()}
    refers = {20: "10", None: "11"}
    assert got.keys() == set(ids)
    for key, html in zip(ids, pages):
        data = (html or "").encode()
        row = got[key]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == ("revisit" if key in refers else "response", refers.get(key))
    assert got[12]["n_segments"] > 100


def test_chunked_framing():
    data = bytes(range(256)) * 99
    assert web_archive.unframed(web_archive.framed(data, 1000)) == data
    assert web_archive.unframed(b"3;a=b\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        web_archive.unframed(b"9\r\nabc\r\n0\r\n\r\n")


# --- packing -------------------------------------------------------------------------------------

def test_best_fit_takes_the_tightest_open_bin():
    lengths = np.sort(np.random.default_rng(8).integers(1, 101, 3000))[::-1]
    room, want = [], []
    for n in lengths:
        fits = [r for r in room if r >= n]
        left = min(fits) if fits else 100
        room.remove(left) if fits else None
        room.append(left - n)
        want.append(100 - left)
    bins, offsets = packing.best_fit(lengths, 100)
    assert offsets.tolist() == want and bins.max() + 1 == len(room)


def test_pieces_and_sequences(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = list(" \n\t'sTmDre.,!|<>#19aÀéßÿ×µ\x1f\x85́ΣςİǅﬁΩ漢😀") + ["<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "o'clock", " "]
    texts = [None, "", *made_up(odd, 800, 9), " ".join(words(3000, 2)), "b" * 5000]
    got = packing.pack(packing.token_pieces(rows_of(spark, texts), file, 1, 64, with_ids=True), 64, rows_per_task=300).toPandas()
    tokenizer = Tokenizer.from_file(file)
    assert got["doc_id"].nunique() == len(texts)
    for key, own in got.sort_values("piece").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[key] or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(own["ids"]) == ids
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[k:k + 256]) for k in range(0, len(ids), 256)]
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64


# --- duplicates ----------------------------------------------------------------------------------

def test_line_runs_match_brute_force(spark):
    rng = random.Random(10)
    texts = [None, "", "\n\n\n\n", "a\nb\nc", "a\nb\nc"] + ["\n".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(120)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.dedup_lines(rows_of(spark, texts)).collect()}
    seen = set()
    for key, text in enumerate(texts):
        lines, cut = (text or "").split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k:k + 3])
            if "".join(window):
                cut |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        want = "\n".join(x for k, x in enumerate(lines) if k not in cut) if text is not None else None
        assert got[key] == (want, len(cut)), text


def test_blank_lines_make_no_run_of_a_single_line(spark):
    texts = ["one\n\nIntroduction\n\ntwo", "three\n\nIntroduction\n\nfour", "\na\n \nb\n\nc\n\n", "x\n\na\nb\n\n\nc\n\ny",
             "\n\na\n\nb\nc\n\n"]
    found = line_dedup.dedup_lines(rows_of(spark, texts)).orderBy("doc_id").collect()
    assert [(r["text"], r["n_removed"]) for r in found] == [*((text, 0) for text in texts[:3]), ("x\n\ny", 6), ("", 8)]


def test_repeated_passages_keep_the_first_and_their_offsets(spark):
    passage, other = " ".join(words(60, 11)), " ".join(words(12, 12))
    texts = [None, "", f"é one\n{passage}", f"漢 two\n{passage.upper()}\nend", f"{other}\nshort", f"x\nshort\n{other}", passage]
    got = {r["doc_id"]: r for r in passage_dedup.dedup_passages(rows_of(spark, texts)).collect()}
    assert [got[k]["text"] for k in range(7)] == [None, "", texts[2], "漢 two\nend", texts[4], "x\nshort", ""]
    cut = got[3]["removed"][0]
    assert texts[3][cut["start"]:cut["end"]] == passage.upper() and cut["first_id"] == 2


def test_repeated_sentences_go_from_changed_lines_and_no_sentence_is_lost(spark):
    """Documents of made-up sentences, dealt at random over lines and repeated in part."""
    rng = random.Random(21)
    stock = [" ".join(words(rng.randint(3, 20), 300 + k)) + rng.choice(".!?") for k in range(40)]
    texts = ["\n".join(" ".join(rng.choices(stock, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    got = passage_dedup.dedup_passages(rows_of(spark, texts)).orderBy("doc_id").collect()
    before, after = " ".join(texts), "\n".join(r["text"] for r in got)
    for sentence in stock:
        assert (sentence in before) == (sentence in after)
        if len(sentence.split()) >= 10:
            assert after.count(sentence) <= 1
    for row in got:
        ends = [0] + [cut["end"] for cut in row["removed"] or []]
        assert row["n_removed"] == len(ends) - 1 and ends == sorted(ends)
        rest = "".join(texts[row["doc_id"]][end:cut] for end, cut in zip(
            ends, [cut["start"] for cut in row["removed"] or []] + [None]))
        assert rest.split() == row["text"].split()


def brute_print(text):
    found = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    shingles = [b" ".join(found[k:k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(13), [None, "", " ", "ÀB c", "one"]
    for k in range(12):
        base = words(120, 100 + k)
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    prints = np.array([brute_print(t) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = np.arange(len(texts))
    for _ in texts:
        group = np.array([group[row].min() for row in near])
    got = simhash.near_duplicates(rows_of(spark, texts)).orderBy("doc_id").toPandas()
    assert got["fingerprint"].tolist() == [f"{p:016x}" for p in prints]
    assert got["component_id"].tolist() == group.tolist()
    kept = simhash.without_near_duplicates(rows_of(spark, texts + texts[:9], [*range(len(texts)), *range(9)]))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.tolist()))


def test_tree_search_finds_every_link():
    rng = np.random.default_rng(14)
    centres = rng.integers(0, 1 << 63, 5, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    prints = np.unique(rng.choice(centres, 300) ^ np.bitwise_xor.reduce(flips, axis=1))
    root = simhash.tree_components(prints, 4)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = np.arange(len(prints))
    for _ in range(20):
        group = np.array([group[row].min() for row in near])
    assert len(set(zip(root.tolist(), group.tolist()))) == len(set(root.tolist())) == len(set(group.tolist()))
    for mask in simhash.block_masks(4)[:1]:
        assert bin(mask & (1 << 64) - 1).count("1") in range(25, 31)


def test_components_of_a_path_and_odd_edges(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 90), (7, 7), (None, 3), (90, 100)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 90: 90, 100: 90}


# --- benchmark passages --------------------------------------------------------------------------

@pytest.mark.parametrize("part_bytes", [64 << 20, 300])
def test_benchmark_passages_match_brute_force(spark, part_bytes):
    rng = random.Random(15)
    items = {k: " ".join(rng.choices("ab cd ef gh".split(), k=n)) for k, n in enumerate([0, 3, 9, 10, 11, 25, 25])}
    texts = [None, "", "AB, cd!"] + ["é".join(["", " "]) + " ".join(rng.choices("Ab cd ef gh x".split(), k=60)) for _ in range(60)]
    texts += [f"x {items[5]} y {items[3]}", items[5].replace(" ", " .. ").upper()]
    bench = spark.createDataFrame([*items.items(), (None, "x"), (8, None)], "item_id long, text string")
    tokens = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = decontamination.find_passages(rows_of(spark, texts), bench, max_benchmark_bytes=part_bytes).collect()
    for row in got:
        own, hit, found = tokens(texts[row["doc_id"]]), set(), set()
        for item, text in items.items():
            w = tokens(text)
            for window in {tuple(w[k:k + 10]) for k in range(max(1, len(w) - 9))} if w else ():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(str(item))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(found))
        assert set(row["items"]) <= set(row["near_items"])


def test_proximity_matches_allow_an_inserted_word(spark):
    item = words(10, 16)
    docs = rows_of(spark, [" ".join(item[:5] + ["extra"] + item[5:])])
    row = decontamination.find_passages(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).first()
    assert (row["items"], row["near_items"]) == ([], ["1"])


# --- empty tables --------------------------------------------------------------------------------

def test_empty_tables(spark):
    docs = rows_of(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (line_dedup.dedup_lines(docs), passage_dedup.dedup_passages(docs), simhash.near_duplicates(docs),
                   simhash.without_near_duplicates(docs), decontamination.find_passages(docs, bench),
                   packing.pack(packing.token_pieces(docs, file, 1, 64), 64), personal_data.find_personal_data(docs),
                   docs.select(secret_scan.secrets(F.col("text")))):
        assert result.count() == 0
    assert decontamination.find_passages(rows_of(spark, ["a b"]), bench).first()["n_hit"] == 0


def test_personal_data_takes_time_in_proportion_to_the_text(spark):
    """Made-up logs: many numbers that are no personal data, and many addresses."""
    numbers = " ".join(str(10 + k % 90_000) for k in range(100_000))
    addresses = " ".join(f"user{k}@mail{k % 7}.example" for k in range(20_000))
    start = time.monotonic()
    found = personal_data.find_personal_data(rows_of(spark, [numbers, addresses, numbers + " card 4111 1111 1111 1111"]))
    spans = {r["doc_id"]: r["personal_data"] for r in found.select("doc_id", "personal_data").collect()}
    assert time.monotonic() - start < 60
    assert [(s["start"], s["end"]) for s in spans[1]] == [m.span() for m in re.finditer(r"\S+", addresses)]
    assert not [s for s in spans[0] if s["kind"] == "email"]
