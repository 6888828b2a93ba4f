"""Texts as numpy arrays of word hashes, and tables stored between stages.

Word hashes are 64-bit keyed hashes of the words' UTF-8 bytes, equal on every
machine, so arrays computed by different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.session import fresh_dir

MIX = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later stages start from stored rows, which survive lost executors.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def arrow_schema(columns: str) -> pa.Schema:
    """Arrow's schema for columns written as in ``CREATE TABLE``."""
    return to_arrow_schema(StructType.fromDDL(columns))


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    array = np.empty(len(words), dtype=object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each pair; not symmetric, so word order counts."""
    mixed = (left ^ (left >> np.uint64(29))) * MIX + right
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by doubling the run length."""
    if len(hashes) < n:
        return hashes[:0]
    runs, length = hashes, 1
    while length * 2 <= n:
        runs = join_hashes(runs[:-length], runs[length:])
        length *= 2
    if length < n:
        runs = join_hashes(runs[:length - n], runs[n - length:])
    return runs


def word_blocks(batches: Iterator[pa.RecordBatch], words_of: Callable[[bytes], list[bytes]],
                text: str, size: int) -> Iterator[tuple[pa.Table, np.ndarray, list[bytes]]]:
    """Consecutive rows in blocks of about ``size`` words.

    Yields the rows, their numbers of words, and the words. A block ends with
    the row that reaches ``size``, so one task holds ``size`` words and one
    text at most.
    """
    rows, lengths, words = [], [], []
    for batch in batches:
        begin = 0
        for at, content in enumerate(utf8(batch.column(text))):
            own = words_of(content)
            lengths.append(len(own))
            words.extend(own)
            if len(words) >= size:
                yield pa.Table.from_batches([*rows, batch.slice(begin, at + 1 - begin)]), np.array(lengths), words
                rows, lengths, words, begin = [], [], [], at + 1
        if begin < batch.num_rows:
            rows.append(batch.slice(begin))
    if rows:
        yield pa.Table.from_batches(rows), np.array(lengths, dtype=np.int64), words


def scatter(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that some of ``keys`` fall into, and the places of those keys."""
    bucket = ((keys ^ (keys >> np.uint64(31))) * MIX >> np.uint64(11)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order])) + 1
    for places in np.split(order, ends) if len(order) else []:
        yield int(bucket[places[0]]), places
