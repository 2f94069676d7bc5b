"""Case- and accent-insensitive text search.

If a table stores a column's normalized key, as the clustered layouts do, a search compares that
key directly. The predicate is then pushed down to the Parquet reader, which skips other key ranges.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, concat_ws, lit, size, startswith

from advancebook.functions.columns import evaluate_once
from advancebook.functions.text import fold, key_column_name, words
from advancebook.operators.grouping import label_rows


@dataclass(frozen=True)
class Criterion:
    """A comparison between a column and a search string, both normalized. Nulls never match."""

    column: str
    compare: Callable[[Column, Column], Column]
    text: str

    def on(self, df: DataFrame) -> Column:
        """Build this criterion's filter condition for ``df``."""
        key_col = key_column_name(self.column)
        normalized = col(key_col) if key_col in df.columns else fold(self.column)
        return self.compare(normalized, fold(lit(self.text)))


def equals(column: str, text: str) -> Criterion:
    """Match values equal to ``text``."""
    return Criterion(column, operator.eq, text)


def starts_with(column: str, text: str) -> Criterion:
    """Match values that start with ``text``."""
    return Criterion(column, startswith, text)


def contains(column: str, text: str) -> Criterion:
    """Match values that contain ``text`` as a substring, even within a word."""
    return Criterion(column, F.contains, text)


def filter_matching_all(df: DataFrame, *criteria: Criterion) -> DataFrame:
    """Return the rows that match every criterion."""
    return df.filter(_combine_criteria(df, criteria))


def filter_matching_any(df: DataFrame, *criteria: Criterion) -> DataFrame:
    """Return the rows that match at least one criterion."""
    return df.filter(reduce(operator.or_, (criterion.on(df) for criterion in criteria)))


def run_searches(
    df: DataFrame, searches: Mapping[str, Sequence[Criterion]]
) -> DataFrame:
    """Run several named searches in one scan, emitting each row once per matching ``search``."""
    conditions = {
        name: _combine_criteria(df, criteria) for name, criteria in searches.items()
    }
    matches = df.filter(reduce(operator.or_, conditions.values()))
    return label_rows(matches, "search", conditions).select("search", *df.columns)


def filter_matching_words(
    df: DataFrame, columns: Sequence[str], query: str, at_least: int
) -> DataFrame:
    """Keep rows with ``at_least`` query words across ``columns``, with the count in ``matched``."""
    matched_words = array_intersect(words(concat_ws(" ", *columns)), words(lit(query)))
    scored = df.withColumn("matched", evaluate_once(size(matched_words)))
    return scored.filter(col("matched") >= at_least)


def _combine_criteria(df: DataFrame, criteria: Iterable[Criterion]) -> Column:
    return reduce(operator.and_, (criterion.on(df) for criterion in criteria))
