"""Shared column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark inlines a named column wherever it is used, so inside a higher-order array function it
    would otherwise be recomputed for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def array_cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array."""
    return _prefix_scan(numbers, lambda acc, x: coalesce(acc, lit(0)) + x)


def array_cumulative_max(numbers: Column) -> Column:
    """Return the inclusive cumulative maximum of an integer array."""
    return _prefix_scan(numbers, greatest)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute a Hillis-Steele scan in O(n log n); appending one element at a time is O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(get(acc, i - stride), x))

    def scan(values: Column) -> Column:
        return aggregate(
            indices(ceil(log2(size(values) + 1)).cast("int")), values, scan_step
        )

    return let(numbers.cast("array<int>"), scan)
