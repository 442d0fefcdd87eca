"""Line de-duplication by overlapping windows of three lines.

A line on its own often repeats by chance; three lines in a row seldom do.  Every
window of three consecutive lines is hashed, windows found more than once anywhere
keep their earliest occurrence, and the lines covered by all later ones are cut.
The earliest copy of each line always survives.  Lines without words do not count:
they go with the line before them, or with the first line if they lead the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.lines import later_occurrences, numbered, with_line_numbers, without_lines

WINDOW = 3
_WORD = r"[^\x20\x09-\x0D]"


def _line_starts(text: Column) -> Column:
    """Where each line with words begins, counting the lines without words that go with it; then the number of lines."""
    lines = F.split(text, "\n")
    places = F.array_compact(F.transform(lines, lambda line, i: F.when(line.rlike(_WORD), i)))
    return F.concat(F.array(F.lit(0)), F.slice(places, 2, F.size(lines)), F.array(F.size(lines)))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated runs of three or more lines cut, and ``n_removed`` lines.

    Lines must match exactly.  Texts of fewer than three lines with words and NULL texts lose
    nothing.  Two hashes of 64 bits tell windows apart.
    """
    worded = F.filter("lines", lambda line: line.rlike(_WORD))

    def window(lines):
        three = [lines[str(k)] for k in range(WINDOW)]
        return F.when(three[-1].isNotNull(), F.struct(
            F.xxhash64(*three).alias("low"), F.xxhash64(*reversed(three)).alias("high")))

    in_a_row = F.arrays_zip(*(F.slice(worded, k + 1, F.size("lines")) for k in range(WINDOW)))
    windows = numbered(docs, F.transform(in_a_row, window), key, text)
    covered = F.transform(F.collect_set("position"), lambda p: F.sequence(p, p + (WINDOW - 1)))
    removed = (later_occurrences(windows, ("low", "high")).groupBy("id", "version")
               .agg(F.array_distinct(F.flatten(covered)).alias("_positions")))
    places = F.flatten(F.transform("_positions", lambda p: F.sequence(F.get("_starts", p), F.get("_starts", p + 1) - 1)))
    return (with_line_numbers(docs, removed, key, text)
            .withColumn("_starts", F.when(F.col("_positions").isNotNull(), _line_starts(F.col(text))))
            .withColumn("_positions", places)
            .withColumns({text: without_lines(F.col(text), F.col("_positions")),
                          "n_removed": F.coalesce(F.array_size("_positions"), F.lit(0))})
            .drop("_positions", "_starts"))
