"""Count the distinct pages containing each substring, across the shards of a multi-shard host.

Shuffling a hash for every substring would move more data than the pages themselves, and most
substrings occur in only one shard, whose suffix array already counts them. Counting therefore uses
two exchanges, each partitioned by hash range:

1. Each substring selects a shorter window of itself as its anchor (a minimizer), usually shared
   with adjacent substrings. Shards send short fingerprints of their anchors to find out which also
   occur in another shard, and which of their pages duplicate a page in an earlier shard.
2. Only substrings with a shared anchor are sent with their full hash and count, then aggregated.

Equal substrings have equal anchors, so the first exchange has no false negatives. Fingerprint
collisions only increase the size of the second exchange.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh3_64_intdigest

from advancebook.llm.batches import is_run_start, hash_windows
from advancebook.llm.host_shards import SHARD_COLUMNS, group_by_shard
from advancebook.llm.rice_codes import pack, pack_ascending, unpack, unpack_ascending
from advancebook.llm.suffix_arrays import SubstringCounts

# A host gets one hash range per this many shards, which bounds the size of each group.
SHARDS_PER_RANGE = 16
# Size of the fingerprint space per byte of a host: about 100 values per anchor in plain prose.
FINGERPRINTS_PER_BYTE = 4

_MESSAGE_SCHEMA = (
    "host string, shard long, shards long, sender long, lists array<binary>"
)
# Every page contains the empty substring, so its total is the host's page count.
EMPTY_SUBSTRING = np.zeros(1, np.uint64)


class ShardTotals(NamedTuple):
    """Host-level page counts for some of a shard's substrings, keyed by hash rank in that shard."""

    ranks: np.ndarray = np.empty(0, np.int64)
    counts: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of(cls, parcels: pa.Table) -> "ShardTotals":
        """Decode one shard's rows from the output of ``compute_host_totals``."""
        _, (ranks, counts) = _decode_messages(parcels, unpack_ascending, unpack)
        return cls(
            _concatenate(ranks).astype(np.int64), _concatenate(counts).astype(np.int64)
        )

    def by_hash(self, streams: Iterable[np.ndarray], length: int) -> SubstringCounts:
        """Return the counts keyed by substring hash, given the shard's token streams."""
        if not len(self.ranks):
            return SubstringCounts()
        return SubstringCounts(
            _distinct(_SubstringOccurrences(streams, length).hashes())[self.ranks],
            self.counts,
        )


def compute_host_totals(
    sharded: GroupedData,
    tokenize_shard: Callable[[pa.Table], Iterable[np.ndarray]],
    length: int,
    shard_bytes: int,
) -> DataFrame:
    """Return, for each shard, the host-level substring counts that it cannot compute locally.

    Args:
        tokenize_shard: Returns the hashed tokens of each page in a shard.
        length: The number of tokens in a substring.
    """

    def get_fingerprint_limit(shard: pa.Table) -> int:
        return int(_shard_count(shard) * shard_bytes * FINGERPRINTS_PER_BYTE)

    def emit_fingerprints(shard: pa.Table) -> pa.Table:
        if _shard_count(shard) == 1:
            return _encode_messages(shard, [])
        occurrences = _SubstringOccurrences(tokenize_shard(shard), length)
        limit = get_fingerprint_limit(shard)
        page_hashes = np.sort(occurrences.pages)
        anchors = _distinct(occurrences.anchors() % np.uint64(limit))
        return _encode_messages(
            shard,
            _range_ids(shard),
            map(
                pack_ascending,
                np.split(page_hashes, _find_range_boundaries(shard, page_hashes)),
            ),
            map(
                pack_ascending,
                np.split(anchors, _find_range_boundaries(shard, anchors, limit)),
            ),
        )

    def emit_partial_counts(shard: pa.Table, parcels: pa.Table) -> pa.Table:
        if _shard_count(shard) == 1:
            return _encode_messages(shard, [])
        occurrences = _SubstringOccurrences(tokenize_shard(shard), length)
        limit = get_fingerprint_limit(shard)
        _, (duplicate_pages, shared_anchors) = _decode_messages(
            parcels, unpack_ascending, unpack_ascending
        )
        is_candidate = _isin_sorted(
            occurrences.anchors() % np.uint64(limit), _concatenate(shared_anchors)
        )
        hashes = occurrences.hashes()
        candidates = _distinct(
            np.append(hashes[: len(is_candidate)][is_candidate], EMPTY_SUBSTRING)
        )
        ranks = np.searchsorted(_distinct(hashes), candidates)
        counts = occurrences.page_counts(
            hashes,
            candidates,
            ~_isin_sorted(occurrences.pages, _concatenate(duplicate_pages)),
        )
        boundaries = _find_range_boundaries(shard, candidates)
        return _encode_messages(
            shard,
            _range_ids(shard),
            map(pack_ascending, np.split(candidates, boundaries)),
            map(pack_ascending, np.split(ranks, boundaries)),
            map(pack, np.split(counts, boundaries)),
        )

    matches = group_by_shard(
        sharded.applyInArrow(emit_fingerprints, _MESSAGE_SCHEMA)
    ).applyInArrow(_match, _MESSAGE_SCHEMA)
    partial_counts = sharded.cogroup(group_by_shard(matches)).applyInArrow(
        emit_partial_counts, _MESSAGE_SCHEMA
    )
    return group_by_shard(partial_counts).applyInArrow(
        _aggregate_hash_counts, _MESSAGE_SCHEMA
    )


class _SubstringOccurrences:
    """All substring occurrences in a shard's deduplicated pages, in page order."""

    def __init__(self, streams: Iterable[np.ndarray], length: int):
        streams_by_hash = {
            xxh3_64_intdigest(stream.tobytes()): stream for stream in streams
        }
        sizes = np.array([len(stream) for stream in streams_by_hash.values()])
        self.pages = np.array(list(streams_by_hash), np.uint64)
        self._length = length
        self._tokens = _concatenate(streams_by_hash.values())
        remaining = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self._tokens))
        self._starts = np.flatnonzero(remaining >= length)
        self._page_ends = np.cumsum(np.maximum(sizes - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return the hash of each occurrence, followed by the hash of the empty substring."""
        return np.append(
            hash_windows(self._tokens, self._length)[self._starts], EMPTY_SUBSTRING
        )

    def anchors(self) -> np.ndarray:
        """Return each occurrence's anchor hash, which depends only on the occurrence's tokens.

        The anchor starts at the offset of the minimum token, modulo a stride. See Groot Koerkamp
        and Pibiri, "The mod-minimizer" (2024). At a length of eight tokens, three substrings share
        an anchor on average.
        """
        stride = max(self._length // 2, 1)
        keys = (self._tokens >> np.uint64(32)).astype(np.int64) * stride
        min_keys = keys[: max(len(keys) - self._length + 1, 0)]
        for offset in range(1, self._length):
            min_keys = np.minimum(
                min_keys, keys[offset : offset + len(min_keys)] + offset % stride
            )
        window_hashes = hash_windows(self._tokens, self._length - stride + 1)
        return window_hashes[self._starts + min_keys[self._starts] % stride]

    def page_counts(
        self, hashes: np.ndarray, candidates: np.ndarray, page_mask: np.ndarray
    ) -> np.ndarray:
        """Count the pages selected by ``page_mask`` whose ``hashes`` include each candidate."""
        pages = zip(np.split(hashes, self._page_ends), page_mask)
        hashes_per_page = (
            _distinct(np.append(page, EMPTY_SUBSTRING))
            for page, is_included in pages
            if is_included
        )
        sorted_hashes = np.sort(_concatenate(hashes_per_page))
        return np.searchsorted(sorted_hashes, candidates, "right") - np.searchsorted(
            sorted_hashes, candidates
        )


def _match(parcels: pa.Table) -> pa.Table:
    """Reply to each sender with its duplicate pages and shared anchors.

    A page is a duplicate if an earlier sender has it. An anchor is shared if any other sender does.
    """
    senders, (page_hashes, anchors) = _decode_messages(
        parcels, unpack_ascending, unpack_ascending
    )
    is_duplicate = np.ones(sum(map(len, page_hashes)), bool)
    is_duplicate[np.unique(_concatenate(page_hashes), return_index=True)[1]] = False
    fingerprints = np.sort(_concatenate(anchors))
    shared_anchors = _distinct(fingerprints[~is_run_start(fingerprints)])
    return _encode_messages(
        parcels,
        senders,
        (
            pack_ascending(local_pages[mask])
            for local_pages, mask in zip(
                page_hashes, _split_like(is_duplicate, page_hashes)
            )
        ),
        (
            pack_ascending(local_anchors[_isin_sorted(local_anchors, shared_anchors)])
            for local_anchors in anchors
        ),
    )


def _aggregate_hash_counts(parcels: pa.Table) -> pa.Table:
    """Sum counts by hash, replying only with totals above both 1 and the sender's local count."""
    senders, (hashes, ranks, counts) = _decode_messages(
        parcels, unpack_ascending, unpack_ascending, unpack
    )
    _, group_ids = np.unique(_concatenate(hashes), return_inverse=True)
    sums = np.bincount(group_ids, _concatenate(counts).astype(float)).astype(np.uint64)
    totals = _split_like(sums[group_ids], hashes)
    reply_masks = [
        total > np.maximum(local_counts, 1)
        for total, local_counts in zip(totals, counts)
    ]
    return _encode_messages(
        parcels,
        senders,
        (
            pack_ascending(local_ranks[mask])
            for local_ranks, mask in zip(ranks, reply_masks)
        ),
        (pack(total[mask]) for total, mask in zip(totals, reply_masks)),
    )


def _shard_count(shard: pa.Table) -> int:
    return shard["shards"][0].as_py()


def _range_ids(shard: pa.Table) -> range:
    return range((_shard_count(shard) - 1) // SHARDS_PER_RANGE + 1)


def _find_range_boundaries(
    shard: pa.Table, sorted_values: np.ndarray, limit: int = 2**64
) -> np.ndarray:
    """Return the indices that split sorted values below ``limit`` into the host's hash ranges."""
    ranges = _range_ids(shard)
    bounds = np.array(
        [limit * range_id // len(ranges) for range_id in ranges[1:]], np.uint64
    )
    return np.searchsorted(sorted_values, bounds)


def _encode_messages(
    sender: pa.Table, receivers: Iterable[int], *lists: Iterable[bytes]
) -> pa.Table:
    """Build one row per receiver with its part of each list, skipping entirely empty messages."""
    rows = {
        receiver: parts for receiver, *parts in zip(receivers, *lists) if any(parts)
    }
    origin = sender.select(SHARD_COLUMNS).take(np.zeros(len(rows), np.int64))
    return pa.table(
        {
            "host": origin["host"],
            "shard": pa.array(list(rows), pa.int64()),
            "shards": origin["shards"],
            "sender": origin["shard"],
            "lists": pa.array(list(rows.values()), pa.list_(pa.binary())),
        }
    )


def _decode_messages(
    parcels: pa.Table, *decoders: Callable[[bytes], np.ndarray]
) -> tuple[list[int], list[list[np.ndarray]]]:
    """Return the sorted senders and their decoded parts of each list.

    Ordering by sender keeps the replies from hash ranges sorted when they are concatenated.
    """
    rows = sorted(zip(parcels["sender"].to_pylist(), parcels["lists"].to_pylist()))
    lists = [
        [decode(parts[i]) for _, parts in rows] for i, decode in enumerate(decoders)
    ]
    return [sender for sender, _ in rows], lists


def _concatenate(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *parts])


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(part) for part in parts])[:-1])


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )
