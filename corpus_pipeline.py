"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each is a function of (spark, docs, folder), where
``folder`` holds the tables ``labels`` and ``benchmark``; all but the last return the columns
of ``documents``.  ``run`` writes each stage's result to the shared work folder before the
next one reads it, so a lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import decontamination, line_dedup, simhash, text_stats
from lakeforge.llm.queries import fit_quality_model, pack_documents
from lakeforge.session import new_run_id, work_path
from lakeforge.sources.tables import read_source


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the other columns in one struct, where an operator's own columns can't clash with them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("_others"))


def _put_back(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from rows of :func:`_set_aside`, some of them ``changed``."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), **changed}
    return found.select(*(own.get(name, F.col("_others").getField(name)).alias(name) for name in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model scores under 0.3."""
    model = fit_quality_model(docs, read_source(spark, folder, "labels"))
    return docs.where(model.column(text_stats.statistics("text")) >= 0.3)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated runs of lines; documents of which nothing is left go."""
    cut = line_dedup.dedup_lines(_set_aside(docs)).where("n_removed = 0 OR text <> ''")
    return _put_back(cut, docs, n_chars=F.when(F.col("n_removed") == 0, F.col("_others.n_chars")).otherwise(F.length("text")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _put_back(simhash.without_near_duplicates(_set_aside(docs), shingle=4, radius=4), docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(_set_aside(docs), read_source(spark, folder, "benchmark"))
    return _put_back(found.where("n_hit = 0"), docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = read_source(spark, folder, "documents")
    path = work_path(spark, "corpus", new_run_id())
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
