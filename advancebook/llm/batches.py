"""Helpers for tasks that process text in Arrow record batches."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from xxhash import xxh3_64_intdigest

from advancebook.llm.expressions import coalesce_empty


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def as_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name and treating null as empty."""
    return coalesce_empty(col_name).cast("binary").alias(col_name)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``max_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        for start, end in find_runs(chunk_ids):
            yield batch.slice(start, end - start)


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return list(zip(starts, [*starts[1:], len(values)]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def hash_tokens(tokens: list[bytes] | list[str]) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` token hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for offset in range(1, width):
        windows = (
            windows * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count]
        )
    return windows
