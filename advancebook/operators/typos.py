"""Find all pairs of strings at edit distance 1 without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from advancebook.sources.scratch import materialize


def find_one_edit_pairs(
    entries: DataFrame, text_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return pairs of entries whose strings differ by one insertion, deletion or substitution.

    ``entries`` must be unique on ``text_column`` and ``within``; only entries with equal ``within``
    values are paired. The result has the structs ``a`` and ``b``, with the string that sorts first
    in ``a``.

    Each string is indexed by the hashes of its single-character deletion variants. Two strings
    with the same variant at the same position differ by a substitution; a string that equals a
    variant of another differs by an insertion. This generates only true matches, however large a
    ``within`` group is. The index holds ids and hashes rather than strings, so the strings are
    compared at the end to rule out hash collisions.
    """
    entries_with_ids = materialize(
        entries.withColumn("entry_id", monotonically_increasing_id())
    )
    pairs = _find_candidate_pairs(entries_with_ids, text_column, within)
    entry = struct(*entries.columns)
    for side in ("one", "other"):
        pairs = pairs.join(
            entries_with_ids.select(
                col("entry_id").alias(f"{side}_id"), entry.alias(side)
            ),
            f"{side}_id",
        )
    left, right = col("one"), col("other")
    same_group = [left[column].eqNullSafe(right[column]) for column in within]
    for condition in (
        *same_group,
        levenshtein(left[text_column], right[text_column], 1) == 1,
    ):
        pairs = pairs.filter(condition)
    is_ordered = left[text_column] < right[text_column]
    return pairs.select(
        when(is_ordered, left).otherwise(right).alias("a"),
        when(is_ordered, right).otherwise(left).alias("b"),
    )


def _find_candidate_pairs(
    entries: DataFrame, text_column: str, within: Sequence[str]
) -> DataFrame:
    """Return the distinct ``one_id`` and ``other_id`` pairs that match in the deletion index."""
    # Position 0 represents the original string, with no character deleted.
    position = col("position")
    variant = when(position > 0, overlay(text_column, lit(""), position, 1)).otherwise(
        col(text_column)
    )
    shared_variants = materialize(
        entries.withColumn("position", explode(sequence(lit(0), length(text_column))))
        .select(xxhash64(*within, variant).alias("hash"), "position", "entry_id")
        .withColumn("sharers", count("*").over(Window.partitionBy("hash")))
        .filter(col("sharers") > 1)
        .drop("sharers")
    )
    left, right = (
        shared_variants.withColumnRenamed("entry_id", f"{side}_id")
        for side in ("one", "other")
    )
    substitutions = left.join(right, ["hash", "position"]).filter(
        col("one_id") < col("other_id")
    )
    insertions = left.filter(position == 0).join(right.filter(position > 0), "hash")
    id_columns = ["one_id", "other_id"]
    return (
        substitutions.select(id_columns).union(insertions.select(id_columns)).distinct()
    )
