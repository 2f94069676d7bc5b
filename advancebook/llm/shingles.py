"""Word n-gram (shingle) sets, and a corpus-wide ordering of shingles by document frequency.

Most shingles occur in only one document and cannot contribute to any overlap. Finding the shared
ones is the only large shuffle in a similarity join, so postings are shuffled in compressed blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, pmod, xxhash64
from xxhash import xxh3_128_digest

from advancebook.llm.batches import (
    as_bytes,
    split_batches,
    hash_tokens,
    find_runs,
    broadcast_with_code,
    is_run_start,
    hash_windows,
)
from advancebook.llm.corpus import row_key
from advancebook.session import get_shuffle_partitions

# A rank packs a shingle's hash into the low bits and its log document frequency into the high bits.
HASH_BITS = 58
MAX_FREQUENCY_CLASS = 31

TEXT_BYTES_PER_BLOCK = 2 * 1024**2
POSTINGS_PER_BUCKET = 500_000

# Sample one in this many documents to detect hot shingles that would skew their bucket. Sampling
# affects only load balancing and shingle order, never the results.
SAMPLING_INTERVAL = 100
MIN_SAMPLED_DOCUMENTS = 10
MAX_HOT_SHINGLES = 500_000


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles, after lowercasing ASCII letters.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = hash_tokens(text.lower().split())
    hashes = hash_windows(word_hashes, min(width, len(word_hashes)))
    sorted_hashes = np.sort(hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
    return sorted_hashes[is_run_start(sorted_hashes)]


def summarize_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, 128-bit ``set_id`` and, if sampled, ``shingles``."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BLOCK):
            shingle_sets = [
                hash_shingles(text, width) for text in batch["text"].to_pylist()
            ]
            samples = [
                s if sampled else None
                for s, sampled in zip(shingle_sets, batch["sampled"].to_pylist())
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_id": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
                    "shingles": pa.array(samples, pa.list_(pa.int64())),
                }
            )

    is_sampled = (pmod(xxhash64("doc_id"), lit(SAMPLING_INTERVAL)) == 0).alias(
        "sampled"
    )
    keyed_df = documents.select(
        row_key("text").alias("key"), as_bytes("text"), is_sampled
    )
    summary_schema = "n_shingles long, set_id binary, shingles array<long>"
    return keyed_df.mapInArrow(
        summarize_batches, f"key struct<doc_id long, content long>, {summary_schema}"
    )


@dataclass(frozen=True)
class HotShingles:
    """Sorted hashes of the most frequent shingles, with their estimated document frequencies."""

    hashes: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def among(cls, shingle_sets: DataFrame) -> "HotShingles":
        """Find up to ``MAX_HOT_SHINGLES`` hot shingles in the sampled ``shingles`` of distinct sets."""
        top_counts = (
            shingle_sets.select(explode("shingles").alias("hash"))
            .groupBy("hash")
            .count()
            .filter(col("count") >= MIN_SAMPLED_DOCUMENTS)
            .orderBy(desc("count"), "hash")
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
            .sort_by("hash")
        )
        # Append a sentinel larger than any hash so that binary search always returns a valid index.
        return cls(
            np.append(top_counts["hash"].to_numpy(), 1 << HASH_BITS),
            np.append(top_counts["count"].to_numpy() * SAMPLING_INTERVAL, 0),
        )

    def frequency(self, hashes: np.ndarray) -> np.ndarray:
        """Return the estimated document frequency of each hash, or 0 if it is not hot."""
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[indices] == hashes, self.frequencies[indices], 0)


def rank_shared_shingles(
    documents: DataFrame, width: int, postings: int, hot: HotShingles
) -> DataFrame:
    """Return ``doc_id`` and ``rank`` for each shingle that a document shares with another.

    Ranks identify shingles and sort rare ones first. Postings are partitioned by hash into buckets
    of bounded size. Hot shingles are already known to be shared, so they are salted by document id.

    Args:
        postings: Total size of the documents' shingle sets.
    """
    spark = documents.sparkSession
    num_buckets = max(
        math.ceil(postings / POSTINGS_PER_BUCKET), get_shuffle_partitions(spark)
    )
    hot_broadcast = broadcast_with_code(spark, hot)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BLOCK):
            texts_by_id = dict(
                zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            )
            shingle_sets = [hash_shingles(text, width) for text in texts_by_id.values()]
            doc_ids = np.repeat(
                np.array(list(texts_by_id), np.int64), [len(s) for s in shingle_sets]
            )
            hashes, doc_ids = _sort_by_first_column(
                np.concatenate(shingle_sets), doc_ids
            )
            bucket_ids = hashes // ((1 << HASH_BITS) // num_buckets + 1)
            is_hot = hot_broadcast.value.frequency(hashes) > 0
            bucket_ids[is_hot] = (
                bucket_ids[is_hot] + doc_ids[is_hot] % 1_000_000_007
            ) % num_buckets
            bucket_ids, hashes, doc_ids = _sort_by_first_column(
                bucket_ids, hashes, doc_ids, kind="stable"
            )
            runs = find_runs(bucket_ids)
            blocks = [
                _compress(hashes[start:end], doc_ids[start:end]) for start, end in runs
            ]
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[is_run_start(bucket_ids)],
                    "block": pa.array(blocks, pa.binary()),
                }
            )

    def rank_shared_postings(bucket: pa.Table) -> pa.Table:
        blocks = [_decompress(block) for block in bucket["block"].to_pylist()]
        hashes, doc_ids = _sort_by_first_column(*np.concatenate(blocks, axis=1))
        counts = np.diff(np.flatnonzero(is_run_start(hashes)), append=len(hashes))
        estimates = hot_broadcast.value.frequency(hashes)
        frequencies = np.where(estimates > 0, estimates, counts.repeat(counts))
        is_shared = frequencies > 1
        freq_classes = np.minimum(
            np.log2(frequencies[is_shared]).astype(np.int64), MAX_FREQUENCY_CLASS
        )
        return pa.table(
            {
                "doc_id": doc_ids[is_shared],
                "rank": freq_classes << HASH_BITS | hashes[is_shared],
            }
        )

    return (
        documents.select("doc_id", as_bytes("text"))
        .mapInArrow(partition_postings, "bucket long, block binary")
        .groupBy("bucket")
        .applyInArrow(rank_shared_postings, "doc_id long, rank long")
    )


def _sort_by_first_column(
    *columns: np.ndarray, kind: str | None = None
) -> list[np.ndarray]:
    order = np.argsort(columns[0], kind=kind)
    return [column[order] for column in columns]


def _compress(hashes: np.ndarray, doc_ids: np.ndarray) -> bytes:
    """Delta-encode the hashes and compress, byte-shuffling first as the high bytes barely vary."""
    columns = np.stack([hashes, doc_ids])
    columns[0, 1:] -= hashes[:-1]
    return zstandard.compress(
        columns.view(np.uint8).reshape(2, -1, 8).swapaxes(1, 2).tobytes(), 1
    )


def _decompress(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(2, 8, -1)
    columns = byte_planes.swapaxes(1, 2).copy().view(np.int64).reshape(2, -1)
    np.cumsum(columns[0], out=columns[0])
    return columns
