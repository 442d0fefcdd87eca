"""Texts in blocks: rows that each hold the words of some megabytes of text as numbers.

A block row has its distinct keys (the dictionary) and ``codes``, the text as places in that
dictionary.  Numbers are stored as bytes, and words with a space between them, since Spark moves
one long value much faster than a list of millions.  These values are compressed as long as
Spark holds them, and only the task that uses a block unpacks it.

What the whole corpus knows of a key, such as its count, reaches the texts by way of the
dictionaries: they are laid out as rows, joined, and brought back to their block.  So no task
needs a table of all words, and a word that is everywhere has one row per block only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from lakeforge.session import new_run_id, work_path

BLOCK_BYTES = 24 << 20
_ROWS = 1 << 18


class Codes(dict):
    """Numbers keys in the order of their first appearance."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int32, len(keys))


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks of the running task that no other task uses."""
    task = TaskContext.get()
    first = (task.partitionId() if task else 0) << 32
    return iter(range(first, first + (1 << 32)))


def _packed(data: np.ndarray | bytes) -> bytes:
    """The bytes of ``data``, compressed, after their number."""
    raw = pa.py_buffer(data)
    return raw.size.to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(value: pa.Scalar) -> pa.Buffer:
    data = value.as_buffer()
    return pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8), "little"), "zstd")


def one_row(schema: pa.Schema, values: dict) -> pa.RecordBatch:
    """A batch with one row; binary columns are given as an array of numbers or a list of words."""
    def laid(value, kind):
        if not pa.types.is_binary(kind):
            return pa.array([value], kind)
        return pa.array([_packed(value if isinstance(value, np.ndarray) else b" ".join(value))], kind)

    return pa.RecordBatch.from_arrays([laid(values[field.name], field.type) for field in schema], schema=schema)


def numbers(column: pa.ChunkedArray | pa.Array, row: int = 0, kind: type = np.int64) -> np.ndarray:
    """The numbers in one row of a binary column."""
    return np.frombuffer(_unpacked(column[row]), kind)


def words_in(column: pa.ChunkedArray | pa.Array, row: int = 0) -> list[bytes]:
    """The words in one row of a binary column."""
    return _unpacked(column[row]).to_pybytes().split(b" ")


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the shared work folder and read back."""
    path = work_path(df.sparkSession, "blocks", new_run_id())
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def entries(blocks: DataFrame, *lists: str, words: str | None = None) -> DataFrame:
    """One row per dictionary entry: the block's other columns, ``place`` from 0, and the entry's values.

    The values of the column ``words`` are words, those of other ``lists`` are numbers.
    """
    source = blocks.select(*(c for c in blocks.columns if c not in lists), *lists)
    n_own = len(source.columns) - len(lists)
    schema = StructType(source.schema.fields[:n_own]).add("place", IntegerType())
    for name in lists:
        schema = schema.add(name, BinaryType() if name == words else LongType())

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                values = [pa.array(words_in(column, k), pa.binary()) if name == words
                          else pa.array(numbers(column, k)) for name, column in zip(lists, batch.columns[n_own:])]
                for start in range(0, len(values[0]), _ROWS):
                    part = [v.slice(start, _ROWS) for v in values]
                    own = [pa.repeat(column[k], len(part[0])) for column in batch.columns[:n_own]]
                    place = pa.array(np.arange(start, start + len(part[0]), dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([*own, place, *part], schema.names)

    return source.mapInArrow(flatten, schema)


def runs(batches: Iterator[pa.RecordBatch], n_rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Sorted batches joined to tables of about ``n_rows`` rows or more; rows with an equal first column stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= n_rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[0].to_numpy()
            last = int(np.argmax(keys == keys[-1]))
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def with_entries(blocks: DataFrame, found: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: StructType | str) -> DataFrame:
    """``use`` applied to every block's row and the rows of ``found`` with the same ``block``."""
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(use, schema)


def numbered(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``id``, from 1 in the given order.  Only the sizes of the sorted parts meet in one task."""
    laid = stored(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    laid = laid.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return laid.join(F.broadcast(starts), "_part").withColumn(
        "id", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_start")
