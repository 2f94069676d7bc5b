"""Test article extraction on synthetic sites and the suffix array against brute-force search."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.extraction import (
    extract_main_text,
    extract_host,
    extract_host_articles,
)
from advancebook.llm.queries import page_texts
from advancebook.llm.rice_codes import pack, pack_ascending, unpack, unpack_ascending
from advancebook.llm.suffix_arrays import count_sharing_streams, build_suffix_array
from tests.llm.samples import LONG_TEXT, generate_text, with_clashing_columns
from tests.support import (
    collect_unordered_rows,
    frame,
    get_physical_plan,
    get_shuffle_write_bytes,
    collect_rows,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def article(page_id):
    """Return a title and two paragraphs, the last of which is shared by three pages."""
    return [
        generate_text(f"title {page_id}", 4),
        generate_text(page_id, 60),
        generate_text(f"quote {page_id // 3}", 20),
    ]


def make_unmarked_page(page_id):
    """Build a page whose boilerplate can only be identified by repetition across pages."""
    title, first, second = article(page_id)
    return (
        f"<div class=c1>{generate_text('menu', 9)}</div><div class=k>{generate_text(f'ad {page_id % 2}', 7)}</div>"
        f"<div class=m><h1>{title}</h1><p>{first}</p><p>{generate_text('notice', 12)}</p><p>{second}</p>"
        f"</div><div class=z>Page {page_id}. {generate_text('legal', 150)}</div>"
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(100, 102), max_size=12), min_size=1),
    st.integers(1, 6),
)
def test_shared_substring_counts_match_brute_force(streams, length):
    def brute_force_count(stream, position):
        starts = range(
            max(position - length + 1, 0), min(position, len(stream) - length) + 1
        )
        windows = [bytes(stream[start : start + length]) for start in starts]
        return max(
            [sum(w in bytes(other) for other in streams) for w in windows], default=1
        )

    actual = count_sharing_streams(
        [np.array(stream, np.uint64) for stream in streams], length
    )
    expected = [
        [brute_force_count(stream, position) for position in range(len(stream))]
        for stream in streams
    ]
    assert [counts.tolist() for counts in actual] == expected


def test_suffix_array_sorts_suffixes_lexicographically():
    suffix_array, _ = build_suffix_array(np.frombuffer(b"banana", np.uint8), depth=6)
    assert suffix_array.tolist() == [5, 3, 1, 0, 4, 2]


@pytest.mark.parametrize("shard_bytes", [10**9, 80_000])
def test_removes_repeated_boilerplate_with_and_without_sharding(spark, shard_bytes):
    rows = [(n, f"https://site.example/{n}", make_unmarked_page(n)) for n in range(120)]
    other_host_row = (
        999,
        "https://other.example/",
        f"<p>{generate_text('legal', 150)}</p>",
    )
    pages = frame(spark, PAGES_SCHEMA, [*rows, other_host_row])
    result = extract_main_text(pages, shard_bytes=shard_bytes, trust_markup=False)
    expected = [(n, " ".join(article(n)), 4) for n in range(120)] + [
        (999, generate_text("legal", 150), 0)
    ]
    assert (
        sorted(collect_rows(result.select("page_id", "text", "n_repeated_blocks")))
        == expected
    )


def test_detects_repeated_blocks_across_shards(spark):
    def make_page(page_id):
        return f"<div class=m><p>{generate_text(page_id, 80)}</div><div>{generate_text(f'ad {page_id // 2}', 12)}"

    rows = [
        (page_id, "https://site.example/", make_page(page_id))
        for page_id in range(1, 60)
    ]
    duplicates = [(100 + n, "https://site.example/", make_page(1)) for n in range(5)]
    result = extract_main_text(
        frame(spark, PAGES_SCHEMA, rows + duplicates), shard_bytes=2_000
    )
    texts = dict(collect_rows(result.select("page_id", "text")))
    assert all(texts[page_id] == generate_text(page_id, 80) for page_id in range(2, 60))
    assert {texts[1], texts[100]} == {
        f"{generate_text(1, 80)} {generate_text('ad 0', 12)}"
    }


@pytest.mark.parametrize(("shard_bytes", "partitions"), [(2_000, 1), (12_000, 7)])
def test_sitewide_frequency_is_computed_across_all_host_shards(
    spark, shard_bytes, partitions
):
    def make_paragraphs(page_id):
        return [
            generate_text(page_id, 80),
            *[generate_text("quote", 20)] * (page_id % 10 < 7),
        ]

    def make_page(page_id, row_index):
        blocks = [
            *[generate_text("notice", 20)] * (page_id < 85),
            *make_paragraphs(page_id),
        ]
        return f"<!-- {row_index} --><article><p>{'<p>'.join(blocks)}</article>"

    # Counting the last page's duplicates would push the notice below the frequency threshold.
    page_ids = [*range(100), *[99] * 30]
    rows = [
        (n, "https://site.example/", make_page(n, row_index))
        for row_index, n in enumerate(page_ids)
    ]
    pages = frame(spark, PAGES_SCHEMA, rows).repartition(partitions)
    result = extract_main_text(pages, shard_bytes=shard_bytes).select("page_id", "text")
    assert sorted(collect_rows(result)) == [
        (n, " ".join(make_paragraphs(n))) for n in page_ids
    ]


def test_sharded_host_shuffles_fewer_bytes_than_raw_html(spark):
    def make_page(page_id):
        return f"<div>{generate_text('menu', 20)}</div><article><p>{generate_text(page_id, 600)}</article>"

    rows = [
        (page_id, "https://site.example/", make_page(page_id)) for page_id in range(600)
    ]
    result = extract_main_text(frame(spark, PAGES_SCHEMA, rows), shard_bytes=100_000)
    texts = {row.page_id: row.text for row in result.collect()}
    assert texts == {page_id: generate_text(page_id, 600) for page_id in range(600)}
    assert 0 < get_shuffle_write_bytes(result) < sum(len(markup) for *_, markup in rows)


@pytest.mark.parametrize("length", [1, 3, 8])
def test_sharded_extraction_matches_single_suffix_array(spark, length):
    rng = random.Random(length)
    words = generate_text("pool", 3_000).split()

    def make_block():
        start = rng.randrange(len(words))
        excerpt = " ".join(words[start : start + rng.randint(1, 14)])
        return f"<div class={rng.choice('xyz')}>{excerpt}</div>"

    html_pages = [
        "".join(make_block() for _ in range(rng.randint(0, 6))) for _ in range(150)
    ]
    html_pages += html_pages[:20]
    rows = [
        (page_id, "https://site.example/", page)
        for page_id, page in enumerate(html_pages)
    ]
    result = extract_main_text(
        frame(spark, PAGES_SCHEMA, rows), length, shard_bytes=2_000
    )
    unsharded = extract_host_articles(html_pages, length)
    assert sorted(collect_rows(result)) == [
        (*row[:2], *extracted) for row, extracted in zip(rows, unsharded)
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1) | st.just(2**64 - 1)))
def test_rice_coding_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert unpack(pack(values)).tolist() == numbers
    assert unpack_ascending(pack_ascending(np.sort(values))).tolist() == sorted(numbers)


def test_markup_rules_remove_boilerplate_from_single_page():
    page = """<!DOCTYPE html><title>Tab</title><style>p {}</style><script>x = "</p>"</script>
        <body class="has-sidebar"><header>Site</header><nav><li><a>Home</a><li><a>About</a></nav>
        <div class="cookie-notice">We use cookies</div><div class="sidebar-left"><main><article>
        <header><h1>Caf&eacute; &amp;\n tea</h1></header><p>One<b>word</b><br>two <!-- no -->
        <button>Like</button><p hidden>Unseen<p>See <a href=/x>this</a>&#33;<div class=ad>Buy</div>
        <ul><li>a<li>b</ul><form><label>Name</label>Sign up</form></article></main></div>
        <section id="comments"><article><p>A long reader comment, far longer than the article</p>
        </article></section><aside>More</aside><div>Stray</div><footer>&copy; us"""
    assert extract_host_articles([page])[0][0] == "Café & tea Oneword two See this! a b"


def test_preserves_article_duplicated_on_every_page_of_host():
    pages = [
        f"<div>Visitor {n}</div><article><p>{generate_text('same', 50)}</article>"
        for n in range(20)
    ]
    assert {text for text, *_ in extract_host_articles(pages)} == {
        generate_text("same", 50)
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from([*"<>/&#;![]-?=\"' a9", "p", "div", "script", "nav", "svg"])
    )
)
def test_handles_malformed_html(fragments):
    (text, *_), _ = extract_host_articles(
        ["".join(fragments), "&#" + "9" * 5000 + "<div>" * 3000]
    )
    assert text == " ".join(text.split())


def test_handles_nulls_duplicates_and_long_pages(spark, as_if_large):
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (None, None, "plain text"),
        *[(3, "http://a.example/", f"<p>{generate_text(3, 30)}")] * 6,
        (4, "http://a.example/", f"<p>{LONG_TEXT}"),
    ]
    pages = with_clashing_columns(frame(spark, PAGES_SCHEMA, rows))
    assert collect_unordered_rows(
        extract_main_text(pages).select("page_id", "text")
    ) == {
        (1, ""): 1,
        (2, ""): 1,
        (None, "plain text"): 1,
        (3, generate_text(3, 30)): 6,
        (4, LONG_TEXT): 1,
    }
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_host_from_url(spark):
    urls = [
        "HTTPS://me@A.example:8080/x?y=http://b",
        "a.example/path//x",
        "//a.example#top",
    ]
    hosts = spark.range(1).select(*(extract_host(lit(url)) for url in urls))
    assert set(hosts.first()) == {"a.example"}


def test_sample_corpus_extraction_matches_article_elements(spark, sample_dir):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_rows(CorpusFolder(spark, sample_dir).pages)
    expected = [
        (page_id, url, extract_article_text(markup)) for page_id, url, markup in pages
    ]
    result = page_texts(spark, sample_dir).select("page_id", "url", "text", "n_chars")
    assert sorted(collect_rows(result)) == [
        (*row, len(row[-1])) for row in sorted(expected)
    ]


def test_sharding_preserves_text_and_shuffles_pages_once(spark, sample_dir):
    pages = CorpusFolder(spark, sample_dir).pages
    sharded = extract_main_text(pages, shard_bytes=10_000).select("page_id", "text")
    assert collect_unordered_rows(sharded) == collect_unordered_rows(
        extract_main_text(pages).select("page_id", "text")
    )
    assert "ReusedExchange" in get_physical_plan(sharded)
