"""Per-document text statistics, the inputs of the quality operators.

Words are maximal runs of characters other than space and the ASCII controls
tab to carriage return.  A NULL text counts as an empty one.  All statistics
come from the whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_ENDS = b".!?"
_PUNCTUATION = b"!\"'(),-./:;?@[]\\^_`{}~+="
_SPACES = b" \t\n\r\x0b\x0c"
_WEIGHTS = (np.random.default_rng(8).integers(0, 1 << 63, WINDOW, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares and means derived from the counts; quality rules and models read these.
RATIOS = ("symbol_share", "dup_line_share", "repeat_word_share", "mean_word_chars", "upper_share",
          "digit_share", "punctuation_share", "exclamation_share", "distinct_word_share",
          "words_per_line", "words_per_sentence", "accent_share", "log_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(window):
        keys += codes[k:k + n] * _WEIGHTS[k]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(np.isin(keys, twice))
    steps[found] += 1
    steps[found + window] -= 1
    return int(np.count_nonzero(np.cumsum(steps)))


def _count(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def measure(data: bytes) -> tuple:
    """COUNTS then RATIOS of one text, given as UTF-8 bytes."""
    words = data.split()
    n_words, n_bytes = len(words), len(data)
    continuation = np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80)
    chars = n_bytes - int(continuation) - _count(data, _SPACES)
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    n_symbols, n_dup_lines = _count(data, SYMBOLS), len(lines) - len(set(lines))
    n_repeat = repeated_words(words)
    per_char, per_word, per_line = 1 / max(chars, 1), 1 / max(n_words, 1), 1 / max(len(lines), 1)
    return (n_words, chars, n_symbols, n_dup_lines, n_repeat,
            n_symbols * per_char, n_dup_lines * per_line, n_repeat * per_word, chars * per_word,
            _count(data, _UPPER) * per_char, _count(data, _DIGITS) * per_char,
            _count(data, _PUNCTUATION) * per_char, data.count(b"!") * per_char,
            len(set(words)) * per_word, n_words * per_line, n_words / (1 + _count(data, _ENDS)),
            int(continuation) * per_char, float(np.log1p(n_words)))


_TYPE = pa.struct([(name, pa.int64()) for name in COUNTS] + [(name, pa.float64()) for name in RATIOS])


@F.arrow_udf(from_arrow_schema(pa.schema(list(_TYPE))))
def _statistics(texts: pa.Array) -> pa.Array:
    columns = list(zip(*(measure(data or b"") for data in texts.to_pylist())))
    return pa.StructArray.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, _TYPE)], fields=list(_TYPE)
    ) if columns else pa.array([], _TYPE)


def statistics(text: str | Column) -> Column:
    """A struct of COUNTS and RATIOS of a text column, NULL counting as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return _statistics(text.cast("binary"))


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                        key: str = "doc_id", text: str = "text") -> pd.DataFrame:
    """RATIOS and ``label`` (0 or 1) of at most ``max_rows`` labelled documents, as a local table.

    The bound makes the table fit the driver and the sample's keys fit a broadcast.
    Rows are taken in hash order of the key, so the choice does not depend on how the
    tables are stored.  Rows without a key or label are left out; of several labels for
    one key the lowest counts.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("_key")).agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key").limit(max_rows))
    found = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
             .join(F.broadcast(sample), "_key")
             .select("_key", "_label", statistics("_text").alias("_s"))
             .select("_key", F.col("_label").alias(label), "_s.*")
             .dropDuplicates(["_key"]))
    return found.select(label, *RATIOS).orderBy("_key").toPandas()
