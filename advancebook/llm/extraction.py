"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings
shared by distinct pages. Blocks covered by those substrings are dropped as site boilerplate, and
unique text is kept. Markup heuristics then catch boilerplate that does not repeat, such as reader
comments or the menu of a single-page host.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract

from advancebook.llm.batches import as_bytes, hash_tokens
from advancebook.llm.expressions import coalesce_empty
from advancebook.llm.host_shards import (
    group_by_shard,
    get_page_markup,
    get_page_metadata,
    shard_pages,
)
from advancebook.llm.host_totals import (
    EMPTY_SUBSTRING,
    ShardTotals,
    compute_host_totals,
)
from advancebook.llm.markup import Block, parse_pages
from advancebook.llm.suffix_arrays import count_sharing_streams

# Text found on at least this number and this fraction of a host's pages is boilerplate, even
# inside an article.
SITEWIDE_PAGES = 5
SITEWIDE_SHARE = 0.8
# Weight multiplier for text that the markup declares as content, used to pick the article's frame.
DECLARED_WEIGHT = 100


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL (scheme optional), or an empty string if it has none."""
    return lower(
        regexp_extract(
            coalesce_empty(url), r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def extract_main_text(
    pages: DataFrame,
    min_repeat_tokens: int = 8,
    shard_bytes: int = 2 * 1024**2,
    trust_markup: bool = True,
) -> DataFrame:
    """Extract each page's article as its content blocks in page order, joined by single spaces.

    Character references are decoded. Paragraphs that an article shares with a few other pages
    (quotations, licence lines, copies) are kept. Null or empty HTML produces empty text, and pages
    without a host are grouped as one host. Every input row produces an output row, but rows with
    identical tokens count as one page. Only ``page_id``, ``url`` and ``html`` are read.

    Args:
        min_repeat_tokens: Minimum length of a shared substring, in tags and words.
        shard_bytes: Target shard size. Larger hosts are split evenly into shards, each with its
            own suffix array. Page counts per substring are first aggregated across the whole
            host, so the result does not depend on how pages are partitioned.
        trust_markup: Whether to also drop blocks whose elements or class names mark boilerplate.

    Returns:
        ``page_id``, ``url``, ``text``, the number of blocks dropped as repeated
        (``n_repeated_blocks``) and the number of others dropped by markup (``n_marked_blocks``).
    """
    pages_with_host = pages.select(
        "page_id", "url", as_bytes("html"), extract_host(col("url")).alias("host")
    )
    sharded = shard_pages(pages_with_host, shard_bytes)
    totals = compute_host_totals(
        sharded, _hash_page_tokens, min_repeat_tokens, shard_bytes
    )

    def extract(shard: pa.Table, totals_table: pa.Table) -> pa.Table:
        shard_totals = ShardTotals.of(totals_table)
        results = extract_host_articles(
            get_page_markup(shard), min_repeat_tokens, trust_markup, shard_totals
        )
        texts, repeated_counts, marked_counts = zip(*results)
        return (
            get_page_metadata(shard)
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("n_repeated_blocks", pa.array(repeated_counts, pa.int64()))
            .append_column("n_marked_blocks", pa.array(marked_counts, pa.int64()))
        )

    schema = pages.select("page_id", "url").schema.add("text", "string")
    schema = schema.add("n_repeated_blocks", "long").add("n_marked_blocks", "long")
    return sharded.cogroup(group_by_shard(totals)).applyInArrow(extract, schema)


def extract_host_articles(
    markup: list[str],
    min_repeat_tokens: int = 8,
    trust_markup: bool = True,
    totals: ShardTotals = ShardTotals(),
) -> list[tuple[str, int, int]]:
    """Return ``(text, n_repeated_blocks, n_marked_blocks)`` for each page of a single host.

    ``totals`` holds host-wide page counts for substrings that also occur outside these pages.
    """
    pages = list(parse_pages(markup))
    streams = [hash_tokens(page.tokens) for page in pages]
    distinct_streams = {stream.tobytes(): stream for stream in streams}
    host_counts = totals.by_hash(distinct_streams.values(), min_repeat_tokens)
    page_counts = count_sharing_streams(
        list(distinct_streams.values()), min_repeat_tokens, host_counts
    )
    counts_by_stream = dict(zip(distinct_streams, page_counts))
    num_host_pages = max(len(distinct_streams), host_counts.of(EMPTY_SUBSTRING)[0])
    sitewide_threshold = max(SITEWIDE_PAGES, SITEWIDE_SHARE * num_host_pages)
    return [
        _select_article(
            _score_blocks(
                page.blocks,
                counts_by_stream[stream.tobytes()],
                sitewide_threshold,
                trust_markup,
            )
        )
        for page, stream in zip(pages, streams)
    ]


def _hash_page_tokens(shard: pa.Table) -> list[np.ndarray]:
    return [
        hash_tokens(page.tokens) for page in parse_pages(set(get_page_markup(shard)))
    ]


class _ScoredBlock(NamedTuple):
    """A block with its repetition features and, if markup is trusted, its markup features."""

    block: Block
    is_repeated: bool
    is_sitewide: bool
    own_words: float
    is_furniture: bool = False
    declared: int = 0
    is_content_frame: bool = False


def _score_blocks(
    blocks: list[Block],
    page_counts: np.ndarray,
    sitewide_threshold: float,
    trust_markup: bool,
) -> list[_ScoredBlock]:
    """Score a page's blocks, given the number of pages that share each of its tokens."""
    bounds = [
        edge
        for block in blocks
        for edge in (block.start, block.start + len(block.words))
    ]
    padded_counts = np.append(page_counts, 1)
    per_token = np.array(
        [padded_counts > 1, padded_counts >= sitewide_threshold, 1 / padded_counts]
    )
    per_block = np.add.reduceat(per_token, bounds or [0], axis=1)[:, ::2].T.tolist()
    scored_blocks = []
    for block, (num_repeated, num_sitewide, weighted_words) in zip(blocks, per_block):
        context = block.setting
        half_length = len(block.words) / 2
        is_boilerplate = context.is_furniture or context.is_layout
        markup_features = (
            (is_boilerplate, context.declared, context.is_content_frame)
            if trust_markup
            else ()
        )
        scored_blocks.append(
            _ScoredBlock(
                block,
                num_repeated > half_length,
                num_sitewide > half_length,
                weighted_words,
                *markup_features
            )
        )
    return scored_blocks


def _select_article(blocks: list[_ScoredBlock]) -> tuple[str, int, int]:
    """Extract the article, treating the frame with the most page-specific text as its body."""
    weights = Counter()
    for entry in blocks:
        if not entry.is_furniture:
            frame_key = entry.block.setting.frame, entry.declared
            weights[frame_key] += entry.own_words * DECLARED_WEIGHT**entry.declared
    article_frame, declared_level = max(weights, key=weights.get, default=(None, 0))

    def is_excluded_by_markup(entry: _ScoredBlock) -> bool:
        return entry.is_furniture or entry.declared < declared_level

    def is_main_content(entry: _ScoredBlock) -> bool:
        in_frame = entry.is_content_frame or entry.block.setting.frame == article_frame
        return in_frame and not is_excluded_by_markup(entry)

    content_word_counts = Counter()
    for entry in filter(is_main_content, blocks):
        content_word_counts[entry.is_sitewide] += len(entry.block.words)
    # A markup-declared article that is mostly sitewide text is duplicated content, not boilerplate.
    is_duplicate = (
        declared_level and content_word_counts[True] > content_word_counts[False]
    )

    article_words, num_repeated, num_marked = [], 0, 0
    for entry in blocks:
        is_content = is_main_content(entry)
        if (
            (entry.is_sitewide and not is_duplicate)
            if is_content
            else entry.is_repeated
        ):
            num_repeated += 1
        elif not is_content and (
            is_excluded_by_markup(entry) or entry.block.is_mostly_links
        ):
            num_marked += 1
        else:
            article_words += entry.block.words
    return " ".join(article_words), num_repeated, num_marked
