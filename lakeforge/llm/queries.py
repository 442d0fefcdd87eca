"""Each operator applied to a folder of input tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (decontamination, lexical_search, line_dedup, packing, passage_dedup, personal_data, phrases,
                           quality_model, quality_rules, secret_scan, simhash, text_model, text_stats,
                           web_archive)
from lakeforge.session import new_run_id, work_path
from lakeforge.sources.tables import read_source

MAX_TRAINING_ROWS = 20_000


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and whether fixed limits and learned rules keep it.

    Fixed limits reject texts under 20 words and texts with over 30% of their words in
    repeated windows.  The rules are learned from at most ``MAX_TRAINING_ROWS`` labelled
    documents; ``rule`` names the one that rejected a document.
    """
    docs = read_source(spark, folder, "documents")
    rows = text_stats.labelled_statistics(docs, read_source(spark, folder, "labels"), "quality", MAX_TRAINING_ROWS)
    rules = quality_rules.learn_rules(rows[list(text_stats.RATIOS)], rows["quality"] == 0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (docs.select("doc_id", text_stats.statistics("text").alias("s")).select("doc_id", "s.*")
            .withColumn("base_failed", failed).withColumn("rule", quality_rules.fired_rule(rules))
            .select("doc_id", *text_stats.COUNTS, "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def held_out(key) -> Column:
    """Marks the fifth of the keys that no model sees; a NULL key is not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality_model.AdditiveModel:
    """The additive model of ``labels.quality``, fitted without the held-out keys."""
    rows = text_stats.labelled_statistics(docs, labels.where(~held_out("doc_id")), "quality", MAX_TRAINING_ROWS)
    return quality_model.fit(text_stats.RATIOS, [rows[name].to_numpy() for name in text_stats.RATIOS],
                             rows["quality"].to_numpy())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score from 0 to 1 for every document; 0.3 and above predicts a good one."""
    docs = read_source(spark, folder, "documents")
    model = fit_quality_model(docs, read_source(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         model.column(text_stats.statistics("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, 4 bits or fewer."""
    return simhash.near_duplicates(read_source(spark, folder, "documents"), shingle=4, radius=4)


def documents_without_repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id and text after cutting runs of three lines found earlier elsewhere."""
    return line_dedup.dedup_lines(read_source(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines of ten words or more found in an earlier document."""
    return passage_dedup.dedup_passages(read_source(spark, folder, "documents").select("doc_id", "text"))


def training_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; one row per piece of a document.

    ``tokenizer_folder`` holds ``word_bpe_49k.json`` and defaults to TOKENIZER_DIR.
    """
    return pack_documents(read_source(spark, folder, "documents"), tokenizer_folder)


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, file, end_id=1, length=4096), capacity=4096)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside ten-word phrases of a benchmark item, and the items found."""
    docs = read_source(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_source(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def _written(spans) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def _digest(spans: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, the digest of their spans, and all spans, from sorted ``spans``."""
    own = F.filter("spans", lambda s: s["kind"].isin(*base))
    counts = [F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in base]
    return spans.select("doc_id", *counts, F.sha2(_written(own), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned passwords and tokens, access keys and other secrets in every document."""
    docs = read_source(spark, folder, "documents")
    return _digest(docs.select("doc_id", secret_scan.secrets(F.col("text")).alias("spans")), ("assign", "access", "hex"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card, phone and other personal numbers in every document."""
    docs = read_source(spark, folder, "documents")
    found = personal_data.find_personal_data(docs.select("doc_id", "text"))
    return _digest(found.withColumnRenamed("personal_data", "spans"), ("email", "ip", "card", "phone"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared work folder, and read them back.

    Pages over 32 KiB are stored in several records.
    """
    path = work_path(spark, "web-archives", new_run_id())
    web_archive.write_archives(read_source(spark, folder, "pages"), path)
    return web_archive.read_archives(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "url", "n_segments")


def best_documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the words they share."""
    docs = read_source(spark, folder, "documents")
    return lexical_search.search(docs, read_source(spark, folder, "benchmark"), top=10)


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return phrases.collocations(read_source(spark, folder, "documents"), top=2000)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a byte model and a word model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return text_model.text_probabilities(read_source(spark, folder, "documents"), held_out, depth=5)
