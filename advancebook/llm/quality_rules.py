"""Rule-based quality filtering: repetition within a text and boilerplate lines across a host.

Lines shared by many documents from the same host, such as menus, notices and signatures, are
removed as boilerplate. Documents with little other content are rejected. Uses only built-in Spark
functions, and shuffles only line hashes to count the lines.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from advancebook.functions.columns import evaluate_once
from advancebook.llm.corpus import (
    materialize_lookup_table,
    row_key,
    unique_column_name,
    with_lookup,
    with_rare_lookup,
    with_text,
)
from advancebook.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    coalesce_empty,
    array_sum,
    split_words,
)
from advancebook.operators.joins import spread_join
from advancebook.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Attributes:
        min_words: Minimum word count for a text to pass.
        max_repeat_percent: Maximum percentage of words in repeated n-grams for a text to pass.
        max_line_documents: A line is removed if it appears in more than this many of its host's
            documents and also exceeds ``max_line_percent``.
        max_line_percent: The corresponding threshold as a percentage of the host's documents.
        max_line_originals: A line is also removed, regardless of host size, if it appears in more
            than this many documents. Near-duplicates count once, leaving them to deduplication.
        min_copy_percent: Documents are near-duplicates if they have the same longest recurring
            line, and recurring lines make up at least this percentage of their words or removing
            those lines would leave too few words.
        min_words_left: Minimum number of words that must remain if any lines are removed.
        min_percent_left: Minimum percentage of words that must remain if any lines are removed.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    min_words_left: int = 20
    min_percent_left: int = 20
    max_line_originals: int = 10
    min_copy_percent: int = 75


def assess_quality(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
    output_col: str = "assessment",
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and add the struct column ``output_col``.

    Line comparison ignores case, whitespace and numeric values. Documents with identical text count
    once, leaving duplicates to deduplication. Null text has no words and stays null, and null hosts
    are grouped as one host. Every row is assessed, including those with a null or duplicate ID.
    Other columns pass through, but an existing column with the output name is overwritten.

    The struct describes the original text with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), ``n_repeat_words``
    (words in repeated word 3-grams) and ``base_failed``. These are followed by ``n_removed_lines``,
    ``n_removed_words`` and ``kept`` (the base rules passed and enough words remain).
    """
    key = row_key(host_col, "text")
    removal_col = unique_column_name(documents, "removal")
    removals = _find_lines_to_remove(
        materialize(_build_line_postings(documents, key, host_col)), limits
    )
    # Compute stats before the join so that no text is shuffled if the caller reads only the struct.
    stats_df = documents.withColumn(
        output_col, _compute_text_stats(coalesce_empty("text"), limits)
    )
    return _apply_quality_rules(
        with_lookup(stats_df, removal_col, key, removals),
        output_col,
        removal_col,
        limits,
    )


def filter_by_quality(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with boilerplate lines removed.

    If the removals are too large to broadcast, a prefilter keeps unaffected texts out of the shuffle.
    """
    key = row_key(host_col, "text")
    output_col = unique_column_name(documents, "assessment")
    removal_col = unique_column_name(documents, "removal")
    removals = _find_lines_to_remove(
        materialize(_build_line_postings(documents, key, host_col)), limits
    )
    joined_df = with_rare_lookup(documents, removal_col, key, removals)
    stats_df = joined_df.withColumn(
        output_col, _compute_text_stats(coalesce_empty("text"), limits)
    )
    return (
        _apply_quality_rules(stats_df, output_col, removal_col, limits)
        .filter(col(output_col)["kept"])
        .drop(output_col)
    )


def _apply_quality_rules(
    df: DataFrame, stats_col: str, removal_col: str, limits: QualityThresholds
) -> DataFrame:
    """Remove the lines listed in ``removal_col`` and add the assessment fields to ``stats_col``."""
    lines = coalesce(col(removal_col)["lines"], array())
    assessed_df = df.withColumn(
        stats_col, _build_assessment(col(stats_col), lines["words"], limits)
    )
    return with_text(assessed_df, _remove_lines(col("text"), lines["number"])).drop(
        removal_col
    )


def _build_line_postings(documents: DataFrame, key: Column, host_col: str) -> DataFrame:
    """Return each document's ``key``, ``host`` and ``lines`` (line number, hash and word count)."""

    def build_posting(line: Column, line_number: Column) -> Column:
        word_count = size(array_remove(split(line, " "), ""))
        line_hash = xxhash64(trim(line))
        return struct(
            line_number.alias("number"),
            line_hash.alias("line"),
            word_count.alias("words"),
        )

    normalized_text = regexp_replace(
        lower(coalesce_empty("text")), r"[\t\x0B\f\r][^\S\n]*| [^\S\n]+", " "
    )
    lines = split(regexp_replace(normalized_text, r"\d+", "0"), "\n")
    return documents.select(
        key.alias("key"),
        xxhash64(host_col).alias("host"),
        transform(lines, build_posting).alias("lines"),
    )


def _find_lines_to_remove(postings: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``key`` and the ``lines`` to remove for each document that has boilerplate."""
    content_hash = col("key")["content"]
    word_counts_df = postings.withColumn(
        "n_words", evaluate_once(array_sum(col("lines")["words"]))
    )
    lines = word_counts_df.select("key", "host", "n_words", inline("lines")).filter(
        col("words") > 0
    )
    host_sizes = postings.groupBy("host").agg(
        count_distinct(content_hash).alias("host_documents")
    )
    recurring_lines = (
        lines.groupBy("host", "line")
        .agg(count_distinct(content_hash).alias("documents"))
        .filter(col("documents") > limits.max_line_documents)
    )
    exceeds_max_percent = 100 * col("documents") > limits.max_line_percent * col(
        "host_documents"
    )
    candidate_lines = spread_join(
        recurring_lines, host_sizes, "host", keys_like=postings
    ).select("host", "line", exceeds_max_percent.alias("has_share"))
    shared_lines = materialize(
        lines.join(materialize_lookup_table(candidate_lines), ["host", "line"])
        .groupBy("key", "host", "n_words")
        .agg(collect_set(struct("words", "number", "line", "has_share")).alias("lines"))
        .withColumn(
            "original",
            _deduplication_key(content_hash, col("lines"), col("n_words"), limits),
        )
    ).select("key", "host", "original", inline("lines"))
    boilerplate_lines = (
        shared_lines.groupBy("host", "line", "has_share")
        .agg(count_distinct("original").alias("originals"))
        .filter(col("has_share") | (col("originals") > limits.max_line_originals))
    )
    return (
        shared_lines.join(
            materialize_lookup_table(boilerplate_lines.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(collect_set(struct("number", "words")).alias("lines"))
    )


def _deduplication_key(
    content_hash: Column,
    shared_lines: Column,
    word_count: Column,
    limits: QualityThresholds,
) -> Column:
    """Return the content hash, or the longest shared line's hash if little content is unique."""
    shared_word_count = array_sum(shared_lines["words"])
    is_mostly_shared = 100 * shared_word_count >= limits.min_copy_percent * word_count
    is_near_duplicate = is_mostly_shared | _has_too_few_words_left(
        word_count, shared_word_count, limits
    )
    return when(is_near_duplicate, array_max(shared_lines)["line"]).otherwise(
        content_hash
    )


def _has_too_few_words_left(
    word_count: Column, removed_count: Column, limits: QualityThresholds
) -> Column:
    remaining = word_count - removed_count
    return (removed_count > 0) & (
        (remaining < limits.min_words_left)
        | (100 * remaining < limits.min_percent_left * word_count)
    )


def _compute_text_stats(text: Column, limits: QualityThresholds) -> Column:
    """Compute the assessment fields that depend only on the text."""

    def compute_counts(words: Column) -> Column:
        lines_with_words = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines_with_words, lambda x: size(x) - size(array_distinct(x))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def apply_base_rules(stats: Column) -> Column:
        word_count = stats["n_words"]
        repeat_count = stats["n_repeat_words"]
        failed = (word_count < limits.min_words) | (
            100 * repeat_count > limits.max_repeat_percent * word_count
        )
        return stats.withField("base_failed", failed)

    return evaluate_once(let(let(split_words(text), compute_counts), apply_base_rules))


def _build_assessment(
    stats: Column, removed_line_words: Column, limits: QualityThresholds
) -> Column:
    removed_count = array_sum(removed_line_words)
    is_too_short = _has_too_few_words_left(stats["n_words"], removed_count, limits)
    return (
        stats.withField("n_removed_lines", size(removed_line_words).cast("long"))
        .withField("n_removed_words", removed_count)
        .withField("kept", ~stats["base_failed"] & ~is_too_short)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(size(lines)), line_numbers)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)
    ).otherwise(text)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram's hash and start offset are packed into a long, and sorting these yields a small set
    of candidate duplicates. Only the candidates are compared by their words, so the count is exact.
    """
    ngram_size = REPEAT_WINDOW_WORDS

    def pack_hash_and_start(start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(ngram_size)))
        return shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start.cast("long"))

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = concat_ws(" ", *(words[start + offset] for offset in range(ngram_size)))
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda s, i: least(s - get(starts, i - 1), lit(ngram_size))
        )
        return array_sum(increments)

    entries = transform(indices(size(words) - ngram_size + 1), pack_hash_and_start)
    candidates = _find_duplicate_entries(entries, lambda entry: shiftright(entry, 32))
    duplicates = _find_duplicate_entries(
        transform(candidates, resolve_ngram), lambda entry: entry["window"]
    )
    return let(sort_array(duplicates["start"]), count_covered_words)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. Entries must sort primarily by that key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), select_duplicates)
