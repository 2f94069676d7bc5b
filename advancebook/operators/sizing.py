"""Size estimates that let small tables skip the overhead of large-table optimizations.

"Small" always means within the session's ``spark.sql.autoBroadcastJoinThreshold``. Sizes come
from Spark's query plan statistics, so no job is triggered.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from advancebook.session import get_shuffle_partitions
from advancebook.sources.scratch import materialize

# Bounds for splitting a table into files or buckets. The maximum is Spark's bucket limit.
BYTES_PER_SPLIT = 256 * 1024**2
MIN_SPLITS = 8
MAX_SPLITS = 100_000

_UNKNOWN_SIZE = 2**63 - 1


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of all sources that ``df`` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _get_plan_size_bytes(sources.apply(index)) for index in range(sources.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the broadcast threshold."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_broadcast(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` as small enough to auto-broadcast in a join."""
    return _get_plan_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= get_broadcast_threshold(df.sparkSession)


def estimate_split_count(df: DataFrame) -> int:
    """Return a file or bucket count, or the shuffle partition count if the size is unknown."""
    size_bytes = estimate_input_bytes(df)
    if size_bytes >= _UNKNOWN_SIZE:
        return get_shuffle_partitions(df.sparkSession)
    return min(max(math.ceil(size_bytes / BYTES_PER_SPLIT), MIN_SPLITS), MAX_SPLITS)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its input is small and recomputing it is cheaper."""
    return df if is_small_input(df) else materialize(df)


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
