"""Pack documents into training sequences using best-two-fit bin packing.

A sequence is filled greedily with the longest pieces that fit. Its shortest piece is then swapped
for the two unpacked pieces that best fill the resulting space, if that improves the fit. See
Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from advancebook.llm.expressions import coalesce_empty
from advancebook.session import get_shuffle_partitions

# Pieces are hashed evenly into buckets of about this size, which are packed in parallel. Every
# bucket has the same length distribution and wastes less than one sequence at its end.
PIECES_PER_LOT = 16_384


def estimate_max_pieces(documents: DataFrame, capacity: int = 2048) -> int:
    """Estimate an upper bound on the number of pieces from byte lengths, without tokenising."""
    max_pieces = F.sum(floor(octet_length(coalesce_empty("text")) / capacity) + 1)
    return documents.agg(max_pieces).first()[0] or 0


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, expected: int | None = None
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Every row, including duplicates, is placed exactly once. Pieces of equal length are taken in
    order of ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are replaced;
    all other columns pass through.

    Args:
        pieces: Rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.
        expected: Approximate upper bound on the number of pieces, e.g. from
            ``estimate_max_pieces``. If omitted, ``pieces`` is counted, which evaluates it twice.
    """
    pieces = pieces.drop("sequence_id", "offset")
    num_buckets = (
        math.ceil((pieces.count() if expected is None else expected) / PIECES_PER_LOT)
        or 1
    )
    # Salting with the partition id spreads even duplicate rows, and is stable across task retries.
    bucket = pmod(
        xxhash64(spark_partition_id(), "doc_id", "piece", "length"), lit(num_buckets)
    )

    def pack_bucket(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.select(columns).sort_by(
            [("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = table["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_id, row_indices in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for index in row_indices:
                sequence_ids[index], offsets[index] = (
                    bin_id * num_buckets + key[0].as_py(),
                    offset,
                )
                offset += lengths[index]
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    columns = pieces.columns
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    # Assign buckets round-robin; hash partitioning would give some tasks several and others none.
    num_partitions = min(num_buckets, get_shuffle_partitions(pieces.sparkSession))
    partitioned = pieces.withColumn("sequence_id", bucket.cast("int")).repartitionById(
        num_partitions, "sequence_id"
    )
    return partitioned.groupBy("sequence_id").applyInArrow(pack_bucket, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield each bin as a list of item indices."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every length must be from 1 to {capacity}")
    unpacked = _UnpackedItems(lengths, capacity)
    while unpacked.longest(capacity):
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if len(items) > 1 and (
            pair := unpacked.tightest_pair(shortest + free_space, shortest)
        ):
            unpacked.put(items.pop())
            items.extend(map(unpacked.take, pair))
        yield items


class _UnpackedItems:
    """Unpacked items indexed by length, with bitsets for fast single-item and pair searches."""

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._items = defaultdict(list)
        # An item of length n sets bit n of _present and bit capacity - n of _mirrored.
        self._present = self._mirrored = 0
        for item in reversed(range(len(lengths))):
            self.put(item)

    def put(self, item: int) -> None:
        length = self._lengths[item]
        if not self._items[length]:
            self._toggle(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._toggle(length)
        return self._items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or 0 if none does."""
        return ((self._present & ((2 << free_space) - 1)) >> 1).bit_length()

    def tightest_pair(
        self, free_space: int, lower_bound: int
    ) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum that fits, if it exceeds ``lower_bound``."""
        for total in range(free_space, lower_bound, -1):
            pair_mask = self._present & (self._mirrored >> (self._capacity - total))
            if total % 2 == 0 and len(self._items[total // 2]) == 1:
                pair_mask ^= 1 << total // 2
            # Prefer the most balanced pair, saving short items for later since they fill gaps best.
            if shorter := ((pair_mask & ((2 << total // 2) - 1)) >> 1).bit_length():
                return total - shorter, shorter
        return None

    def _toggle(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)
