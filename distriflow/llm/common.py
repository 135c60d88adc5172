"""Helpers shared by the corpus operators: staged tables, Arrow batches, words and shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from distriflow.session import run_folder

#: Rows taken from an Arrow batch at a time, so that a task holds few decoded texts at once.
SLICE_ROWS = 256
SLICE_BYTES = 4_000_000

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S32, _S29 = np.uint64(32), np.uint64(29)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps reread the files instead of recomputing ``df``, also when executors were lost meanwhile.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``rows``, and of SLICE_BYTES of text unless one row has more."""
    for batch in batches:
        size = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
                size += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        upto, start = np.cumsum(size), 0
        while start < batch.num_rows:
            before = upto[start - 1] if start else 0
            end = max(start + 1, min(start + rows, int(np.searchsorted(upto, before + SLICE_BYTES, "right"))))
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """Values of a string column; null counts as empty."""
    return [value or "" for value in column.to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    values = (values ^ (values >> _S32)) * _M1
    values = (values ^ (values >> _S29)) * _M2
    return values ^ (values >> _S32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words in ``text``.

    A-Z count as a-z; words end at ASCII white space. A text of fewer words is one shingle; without words the
    set is empty.
    """
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    rolled = hashes[:count]
    for k in range(1, size):
        rolled = mix(rolled) + hashes[k : k + count]
    return np.unique(rolled)
