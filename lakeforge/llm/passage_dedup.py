"""Removal of passages that repeat across documents, by hashing lines and their sentences.

Units are compared after lower-casing and collapsing white space and digits.  Of all
units with one digest the earliest, by document id and place, stays; the rest are cut.
Whole lines catch boilerplate of short sentences; sentences catch a passage that was
pasted into another line or changed in part.  Every unit cut has an equal one that stays:
what makes a line a repeat also makes its sentences repeats of the same earlier line.
Each cut is reported with its place in the original text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lakeforge.llm.lines import later_occurrences, numbered, with_line_numbers

#: A sentence ends with the white space after its mark.
SENTENCE_END = r"(?<=[.!?]\s)"
_WHOLE_LINE = -1


def normalised(line: Column) -> Column:
    """Lower case, single spaces, every number written as 0."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\s+", " "), r"\d+", "0"))


def line_units(lines: Column, min_words: int) -> Column:
    """Digest and place of each line and each sentence of at least ``min_words`` words; NULL for others.

    A line of one sentence is that sentence.
    """
    def unit(clean, line, sentence):
        return F.when(F.size(F.split(clean, " ")) >= min_words, F.struct(
            F.xxhash64(clean).alias("low"), F.xxhash64(F.lit("passage"), clean).alias("high"),
            line.cast("int").alias("line"), sentence.cast("int").alias("sentence")))

    def of_line(sentences, line):
        whole = F.when(F.size(sentences) > 1, unit(F.array_join(sentences, ""), line, F.lit(_WHOLE_LINE)))
        return F.concat(F.array(whole), F.transform(sentences, lambda s, place: unit(F.rtrim(s), line, place)))

    split = F.transform(F.transform(lines, normalised), lambda clean: F.split(clean, SENTENCE_END))
    return F.flatten(F.transform(split, of_line))


_CUT = StructType().add("text", "string").add(
    "spans", ArrayType(StructType().add("start", "long").add("end", "long")))


def without_units(text: str, cuts: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int] | None]]:
    """The text without the given (line, sentence) places, in order, and each cut's characters.

    A line of which nothing is left goes with its line end.  A sentence of a line that was cut
    whole has no span of its own.
    """
    by_line: dict[int, list[int]] = {}
    for line, sentence in cuts:
        by_line.setdefault(line, []).append(sentence)
    kept, spans, at = [], [], 0
    for number, line in enumerate(text.split("\n")):
        places = by_line.get(number, [])
        if not places:
            kept.append(line)
        elif places[0] == _WHOLE_LINE:
            spans += [(at, at + len(line)), *[None] * (len(places) - 1)]
        else:
            sentences = re.split(SENTENCE_END, line, flags=re.ASCII)
            ends = [at]
            for sentence in sentences:
                ends.append(ends[-1] + len(sentence))
            spans += [(ends[k], ends[k + 1]) for k in places]
            rest = "".join(s for k, s in enumerate(sentences) if k not in set(places))
            if rest.strip():
                kept.append(rest)
        at += len(line) + 1
    return "\n".join(kept), spans


@F.arrow_udf(_CUT)
def _cut(texts: pa.Array, lines: pa.Array, sentences: pa.Array) -> pa.Array:
    found = []
    for text, *places in zip(texts.to_pylist(), lines.to_pylist(), sentences.to_pylist()):
        if not places[0]:
            found.append(None)
            continue
        rest, spans = without_units(text, list(zip(*places)))
        found.append({"text": rest, "spans": [s and {"start": s[0], "end": s[1]} for s in spans]})
    return pa.array(found, to_arrow_type(_CUT))


def dedup_passages(docs: DataFrame, min_words: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines and sentences of at least ``min_words`` words.

    Adds ``n_removed`` and ``removed``, NULL if nothing was cut, else an array of (start, end, first_id): the cut unit's
    characters in the original text, end exclusive, and the document that keeps it.
    NULL and empty texts lose nothing.
    """
    units = numbered(docs, line_units(F.col("lines"), min_words), key, text)
    cuts = F.array_sort(F.collect_list(F.struct("line", "sentence", "first_id")))
    later = later_occurrences(units, ("low", "high")).groupBy("id", "version").agg(cuts.alias("_cuts"))
    spans = F.zip_with("_rest.spans", "_cuts", lambda span, cut: F.when(
        span.isNotNull(), F.struct(span["start"], span["end"], cut["first_id"])))
    return (with_line_numbers(docs, later, key, text)
            .withColumn("_rest", _cut(F.col(text), F.col("_cuts.line"), F.col("_cuts.sentence")))
            .withColumns({"removed": F.array_compact(spans),
                          text: F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.col("_rest.text"))})
            .withColumn("n_removed", F.coalesce(F.array_size("removed"), F.lit(0))).drop("_cuts", "_rest"))
