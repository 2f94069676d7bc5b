"""Joins that handle key skew by salting.

Adaptive query execution splits a skewed partition only if both sides of a join come directly from
a shuffle. Most joins here have an aggregate on one side, so they salt their hot keys explicitly.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from advancebook.operators.sizing import (
    is_broadcast,
    is_small_input,
    get_broadcast_threshold,
)
from advancebook.session import get_shuffle_partitions

# A key is hot if it holds a full partition's share of the rows and at least 1 / MAX_HOT_KEYS of
# all rows, which caps the number of hot keys at this value.
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows are too rare to estimate reliably or to overload a task.
MIN_SAMPLED_ROWS = 5
# Keep salt buckets much smaller than a partition, because several may hash to the same one.
SALTS_PER_PARTITION = 4
# Maximum number of copies of one row that a task generates at once.
COPIES_PER_CHUNK = 100_000

_SALT_COLUMN = "join_salt"


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Compute ``rows.join(other, on, how)``, salting hot keys to spread them across partitions.

    A hot key's rows are split into salt buckets, and its rows in ``other`` are replicated to each
    bucket. Hot keys are detected by sampling, which affects partition balance but never the result.
    Salting is skipped if ``rows`` is small or Spark would broadcast ``other``.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: A DataFrame to sample for hot keys instead, if ``rows`` is expensive to compute.
        hot: The result of ``find_hot_keys``, so that several joins of one table share one sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be spread")
    join_keys = _get_key_columns(on)
    sample_source = rows if keys_like is None else keys_like
    if is_small_input(sample_source) or is_broadcast(other):
        return rows.join(other, join_keys, how)
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    if hot is None:
        hot = hot_values(
            sample_source, key_hash, get_shuffle_partitions(rows.sparkSession)
        )
    if not hot:
        return rows.join(other, join_keys, how)
    salt_count = get_salt_count(key_hash, hot)
    salted = rows.withColumn(_SALT_COLUMN, pmod(deterministic_salt(rows), salt_count))
    replicated = other.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*join_keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def find_hot_keys(rows: DataFrame, *keys: str | Sequence[str]) -> dict[int, int]:
    """Find the hot values of several join keys in a single pass, for use in ``spread_join``."""
    if is_small_input(rows):
        return {}
    key_hashes = explode(array(*(xxhash64(*_get_key_columns(key)) for key in keys)))
    return hot_values(
        rows, key_hashes, len(keys) * get_shuffle_partitions(rows.sparkSession)
    )


def anti_join_aggregated(aggregated: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join aggregated rows against ``keys``, matching on all columns of ``keys``.

    Spark may push a native anti join below the aggregation, which would shuffle all raw rows of a
    hot key to one task. An outer join is not pushed down.
    """
    flagged_keys = keys.withColumn("is_listed", lit(True))
    joined = aggregated.join(flagged_keys, keys.columns, "left")
    return joined.filter(col("is_listed").isNull()).select(aggregated.columns)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, then drop that column.

    This reproduces a one-to-many join from a count per key. Bounded chunks are shuffled before
    they are exploded, so the copies of a single row are generated across all tasks.
    """
    chunk_start = explode(sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK)))
    chunks = rows.withColumn("portion_start", chunk_start)
    chunk_size = least(col(count_col) - col("portion_start"), lit(COPIES_PER_CHUNK))
    return (
        chunks.withColumn(_SALT_COLUMN, deterministic_salt(chunks))
        .repartition(get_shuffle_partitions(rows.sparkSession), _SALT_COLUMN)
        .withColumn("copy", explode(sequence(lit(1), chunk_size)))
        .select(rows.drop(count_col).columns)
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose id is not in the single-column DataFrame ``ids``, if no shuffle is needed.

    Use this before an aggregation whose result is joined to ``ids`` anyway. The ids are broadcast
    only if their estimated size fits the session's threshold; otherwise all rows are returned.
    """
    ((id_col, dtype),) = ids.dtypes
    text_bytes = octet_length(id_col) if dtype == "string" else lit(0)
    size_estimate = ids.agg(coalesce(F.sum(text_bytes + 8), lit(0)))
    if is_small_input(rows) or size_estimate.first()[0] > get_broadcast_threshold(
        rows.sparkSession
    ):
        return rows
    return rows.join(broadcast(ids), ids.columns, "left_semi")


def hot_values(rows: DataFrame, value: Column, partitions: int) -> dict[int, int]:
    """Sample the rows to find values frequent enough to fill one of ``partitions`` partitions.

    Each value maps to its salt count, a power of two proportional to its row count, so there are
    only a few salt buckets per partition in total. ``value`` must not be null.
    """
    max_hot_values = min(partitions, MAX_HOT_KEYS)
    counts = (
        rows.sample(fraction=SAMPLE_FRACTION, seed=0)
        .select(value.alias("value"))
        .rollup("value")
        .agg(count("*").alias("rows"), grouping("value").alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(max_hot_values + 1)
    )
    if not counts:
        return {}
    sample_size = counts[0].rows
    rows_per_salt = sample_size / (partitions * SALTS_PER_PARTITION)
    return {
        entry.value: 2 ** math.ceil(math.log2(entry.rows / rows_per_salt))
        for entry in counts[1:]
        if entry.rows >= max(sample_size / max_hot_values, MIN_SAMPLED_ROWS)
    }


def get_salt_count(value: Column, hot: Mapping[int, int]) -> Column:
    """Return the salt count that ``hot_values`` assigned to a value, or 1 if it is not hot."""
    cases = [
        when(value.isin([key for key in hot if hot[key] == salt_count]), salt_count)
        for salt_count in sorted(set(hot.values()))
    ]
    return coalesce(*cases, lit(1))


def deterministic_salt(rows: DataFrame) -> Column:
    """Return an integer salt that distributes rows evenly, including exact duplicates.

    The salt depends on the row and its partition but, unlike a random number, not on row order
    within the partition. A retried task therefore sends every row to the same output partition.
    """
    return F.hash(spark_partition_id(), *rows.columns)


def _get_key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
