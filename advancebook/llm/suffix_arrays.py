"""Find substrings shared by multiple token streams using a suffix array."""

from typing import NamedTuple

import numpy as np

from advancebook.llm.batches import is_run_start, hash_windows


class SubstringCounts(NamedTuple):
    """Sorted substring hashes and the number of streams that contain each substring."""

    hashes: np.ndarray = np.empty(0, np.uint64)
    counts: np.ndarray = np.empty(0, np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count for each hash, or 0 if it is not present."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.counts[indices], 0)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and suffix ranks, sorted to ``depth`` tokens by prefix doubling.

    Suffixes have the same rank if and only if their first ``depth`` tokens are equal.
    """
    suffix_array, ranks = _sort_and_rank(tokens)
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:]
        suffix_array, ranks = _sort_and_rank(ranks * (len(tokens) + 1) + next_ranks)
        prefix_length += step
    return suffix_array, ranks


def count_sharing_streams(
    streams: list[np.ndarray],
    min_length: int,
    global_counts: SubstringCounts = SubstringCounts(),
) -> list[np.ndarray]:
    """Return, per token, the most streams that share any ``min_length`` substring covering it.

    The count is 1 for a token outside any such repeat. Longer repeats need no separate search,
    because they consist of minimum-length repeats. If a substring's ``hash_windows`` value is in
    ``global_counts``, which also covers streams not passed here, its count is taken from there.
    """
    lengths = np.array([len(stream) + 1 for stream in streams])
    # Terminate each stream with a unique sentinel so that repeats cannot cross stream boundaries.
    sentinels = np.arange(len(streams), dtype=np.uint64)
    tokens = np.concatenate(
        [np.append(stream, sentinel) for stream, sentinel in zip(streams, sentinels)]
    )
    suffix_array, ranks = build_suffix_array(tokens, min_length)

    # Adjacent suffix array entries with equal rank are occurrences of the same substring.
    is_first = is_run_start(ranks[suffix_array])
    repeat_starts = suffix_array[~(is_first & np.append(is_first[1:], True))]
    stream_ids = np.repeat(np.arange(len(streams)), lengths)
    rank_stream_keys = np.sort(
        ranks[repeat_starts] * len(streams) + stream_ids[repeat_starts]
    )
    per_stream_ranks = rank_stream_keys[is_run_start(rank_stream_keys)] // len(streams)
    window_counts = np.bincount(per_stream_ranks, minlength=len(tokens) + 1)[ranks]
    if len(global_counts.hashes):
        known_counts = global_counts.of(hash_windows(tokens, min_length))
        window_counts[: len(known_counts)] = np.maximum(
            window_counts[: len(known_counts)], known_counts
        )

    max_counts = np.maximum(window_counts, 1)
    for offset in range(1, min_length):
        np.maximum(
            max_counts[offset:], window_counts[:-offset], out=max_counts[offset:]
        )
    return [part[:-1] for part in np.split(max_counts, np.cumsum(lengths)[:-1])]


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start(keys[order]))
    return order, ranks
