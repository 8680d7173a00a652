"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caclens.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"

#: Each byte with A-Z in lower case.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: The same, with ASCII punctuation and control characters as spaces.
LETTERS = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER], np.uint8)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, so a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_copies(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each ``key`` and its number of rows as ``copies``.

    Keys with over a ten-thousandth of all rows, of which there can't be more
    than ten thousand, are sent to all tasks, so that no task gets all the
    rows of such a key.
    """
    facts = settle(facts)
    total = facts.agg(F.sum("copies")).first()[0] or 0
    large = F.broadcast(facts.where(F.col("copies") > total / 10_000))
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(facts, key))


def in_fold(id_col: str, folds: int) -> Column:
    """True for the rows held out of training: crc32 of the id's text is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def map_texts(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Run ``work`` over Arrow batches of ``df`` inside the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return df.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; NULL as empty."""
    return pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary()).to_pylist()


class Tokens:
    """The words of a batch of texts as integer codes.

    ``codes`` holds one code per word over all texts, ``words`` the distinct
    words they stand for, and text i owns ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, fold: np.ndarray = LOWER):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
        folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at - at[0]), pa.py_buffer(fold[raw]))
        lists = pc.ascii_split_whitespace(folded)
        flat = lists.flatten()
        real = pc.greater(pc.binary_length(flat), 0)
        ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
        self.bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)]
        coded = flat.filter(real).dictionary_encode()
        self.codes = coded.indices.to_numpy(zero_copy_only=False)
        self.words = coded.dictionary.cast(pa.large_string())


def pieces(batch: pa.RecordBatch, column: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each, at least one row; bounds a task's memory."""
    lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = done = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(lengths, done + size, side="right")))
        yield batch.slice(start, end - start)
        start, done = end, lengths[end - 1]
