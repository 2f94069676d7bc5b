"""Corpus table readers and join helpers that minimize shuffling of large text columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, length, lit, struct, xxhash64

from advancebook.operators.sieve import KeySieve
from advancebook.operators.sizing import estimate_input_bytes, get_broadcast_threshold
from advancebook.sources.scratch import materialize

# Tables within both limits are broadcast to avoid shuffling the document text.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_STORED_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class CorpusFolder:
    """Corpus tables under one path, each a Parquet file or folder called ``<name>.parquet``."""

    spark: SparkSession
    path: str

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0/1) ``quality`` and ``toxic`` labels by ``doc_id``, for some documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must not appear in training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversations with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash to disambiguate null or duplicate ids."""
    return struct("doc_id", xxhash64(*content_cols).alias("content"))


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if the measured size is within the limits.

    Joins fall back to a shuffle if the table is too large or the session disables broadcasting.
    """
    materialized = materialize(rows)
    return broadcast(materialized) if _fits_broadcast(materialized) else materialized


def with_lookup(rows: DataFrame, name: str, key: Column, table: DataFrame) -> DataFrame:
    """Set the struct column ``name`` to the row of ``table`` matching ``key``, or null if none.

    ``table`` must be unique on its ``key`` column. Its other columns are nested in the struct, so
    they cannot collide with those of ``rows``. The join key is computed up front to avoid shuffling
    text that is only needed to derive it.
    """
    return _join_lookup_row(
        rows.withColumn(name, key), name, materialize_lookup_table(table)
    )


def with_rare_lookup(
    rows: DataFrame, name: str, key: Column, table: DataFrame
) -> DataFrame:
    """Like ``with_lookup``, but optimized for a table that matches a small fraction of the rows.

    If the table is too large to broadcast, only rows that pass a prefilter on its keys are
    shuffled. In that case ``rows`` is evaluated twice, so it must be deterministic.
    """
    keyed = rows.withColumn(name, key)
    lookup = materialize(table)
    if _fits_broadcast(lookup):
        return _join_lookup_row(keyed, name, broadcast(lookup))
    candidates, unmatched = _split_by_prefilter(keyed, name, KeySieve.of(lookup, "key"))
    null_padded = unmatched.drop(name).withColumn(name, lit(None))
    return _join_lookup_row(candidates, name, lookup).union(null_padded)


def join_with_prefilter(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Inner join ``rows`` with a table that matches only a small fraction of them.

    If the table is too large to broadcast, only rows that pass a prefilter on the first join key
    are shuffled.
    """
    lookup = materialize(table)
    if _fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on)
    candidates, _ = _split_by_prefilter(rows, on[0], KeySieve.of(lookup, on[0]))
    return candidates.join(lookup, on)


def anti_join_keys(rows: DataFrame, key: str, exclusions: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or absent from the same column of ``exclusions``.

    If the excluded keys are too many to broadcast, an approximate prefilter is applied instead, and
    a lookup of its false positives makes the result exact. ``rows`` is shuffled only if that lookup
    is also too large to broadcast.
    """
    excluded_keys = materialize(exclusions.select(key).dropna())
    if _fits_broadcast(excluded_keys):
        return rows.join(
            broadcast(excluded_keys), rows[key] == excluded_keys[key], "left_anti"
        )
    prefilter = KeySieve.of(excluded_keys, key)
    candidates, _ = _split_by_prefilter(rows.select(key), key, prefilter)
    candidate_col = unique_column_name(rows, "passes")
    false_positive_col = unique_column_name(rows, "mistake")
    flagged = with_lookup(
        prefilter.mark(rows, key, candidate_col),
        false_positive_col,
        col(key),
        candidates.subtract(excluded_keys).toDF("key"),
    )
    is_excluded = (
        col(candidate_col) & col(false_positive_col).isNull() & col(key).isNotNull()
    )
    return flagged.filter(~is_excluded).drop(candidate_col, false_positive_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    is_taken = name.lower() in map(str.lower, rows.columns)
    return unique_column_name(rows, f"{name}_") if is_taken else name


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn("n_chars", length("text").cast("long"))


def _fits_broadcast(materialized: DataFrame) -> bool:
    return (
        get_broadcast_threshold(materialized.sparkSession) >= 0
        and estimate_input_bytes(materialized) <= MAX_BROADCAST_STORED_BYTES
        and materialized.count() <= MAX_BROADCAST_ROWS
    )


def _join_lookup_row(keyed: DataFrame, name: str, table: DataFrame) -> DataFrame:
    """Replace the join key in ``name`` with the matching ``table`` row, as the last column."""
    entries = table.select(struct("*").alias(name))
    return keyed.join(entries, keyed[name] == entries[name]["key"], "left").drop(
        keyed[name]
    )


def _split_by_prefilter(
    rows: DataFrame, key: str, prefilter: KeySieve
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass the prefilter and those that do not."""
    candidate_col = unique_column_name(rows, "passes")
    flagged = prefilter.mark(rows, key, candidate_col)
    return flagged.filter(col(candidate_col)).drop(candidate_col), flagged.filter(
        ~col(candidate_col)
    ).drop(candidate_col)
