"""Merging the small files that daily appends leave in the table of disbursements."""

import logging
import math
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from advancebook.operators.joins import deterministic_salt
from advancebook.operators.rollups import lending_totals
from advancebook.sources.scratch import materialize
from advancebook.sources.stored import StoredTable

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2


def compact_disbursements(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the months whose files average under half the target size, and no others.

    New files enter the table only after their row counts, totals and a checksum of all values have
    been found equal to the old ones, so a stop or a fault changes nothing. Running it again changes
    no file. Superseded files are removed if this application wrote them; the others are logged and
    left to the owner's retention policy, since another reader may still be using them.

    Returns:
        Per ``opened_month`` its ``files_before`` and ``files_after``.
    """
    before = after = _get_monthly_file_stats(table)
    # Merged files compress better, which can leave a month worth merging once more.
    while wanted := _get_target_file_counts(after, target_bytes):
        old = table.read_partitions(wanted)
        table.replace_partitions(
            _dealt(old, wanted),
            balance=False,
            check=partial(_verify_control_totals, old),
        )
        after = _get_monthly_file_stats(table)
    for folder in table.clear_superseded():
        logger.info("%s is superseded, but was written by another run", folder)
    same_month = col("before.opened_month").eqNullSafe(col("after.opened_month"))
    return (
        before.alias("before")
        .join(after.alias("after"), same_month)
        .select("before.opened_month", "before.files", "after.files")
        .toDF("opened_month", "files_before", "files_after")
    )


def _get_monthly_file_stats(table: StoredTable) -> DataFrame:
    files = table.read_files().select("opened_month", "length")
    sizes = count("*").alias("files"), F.sum("length").alias("bytes")
    return materialize(files.groupBy("opened_month").agg(*sizes))


def _get_target_file_counts(
    sizes: DataFrame, target_bytes: int
) -> dict[str | None, int]:
    """For each month with too many files, how many it should have."""
    crowded = sizes.filter(col("files") > ceil(2 * col("bytes") / target_bytes))
    months = crowded.select(col("opened_month").cast("string"), "bytes").collect()
    return {month: math.ceil(size / target_bytes) for month, size in months}


def _dealt(rows: DataFrame, wanted: dict[str | None, int]) -> DataFrame:
    """The rows with one task for each file that is wanted."""

    def by_month(numbers) -> Column:
        entries = chain.from_iterable(zip(map(str, wanted), numbers))
        month = coalesce(col("opened_month").cast("string"), lit(str(None)))
        return create_map(*map(lit, entries))[month]

    first_task = by_month(accumulate(wanted.values(), initial=0))
    task = first_task + pmod(deterministic_salt(rows), by_month(wanted.values()))
    return (
        rows.withColumn("task", task)
        .repartitionById(sum(wanted.values()), "task")
        .drop("task")
    )


def _verify_control_totals(old: DataFrame, new: DataFrame) -> None:
    def control_totals(rows: DataFrame) -> set:
        checksum = F.sum(xxhash64(*old.columns).cast("decimal(28,0)"))
        return set(
            rows.groupBy("opened_month").agg(*lending_totals(), checksum).collect()
        )

    if differing := control_totals(old) ^ control_totals(new):
        raise RuntimeError(f"the merged files differ from the old ones: {differing}")
