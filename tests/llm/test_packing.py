"""Test tokenization against the reference tokenizer and best-two-fit against brute-force search."""

import math
import os
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from advancebook.llm import packing
from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    estimate_max_pieces,
)
from advancebook.llm.queries import packed_pieces
from advancebook.llm.tokenizing import (
    CachingEncoder,
    tokenize_and_split,
    default_tokenizer,
)
from advancebook.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tests.support import collect_unordered_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85 ́ΣσİeA1'.😀\x00",
    "'s",
    "<|endoftext|>",
    "a-b!",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_contiguous_packing(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - sorted_pdf.length == sorted_pdf.offset
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded
    ] == expected


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [
        [lengths[index] for index in indices] for indices in best_two_fit(lengths, 10)
    ]
    assert bins == [[5, 3, 2], [4, 3, 3]]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=40))
def test_bin_load_matches_greedy_packing_with_best_swap(lengths):
    remaining = dict(enumerate(lengths))
    for indices in best_two_fit(lengths, 40):
        greedy_bin, skipped = [], []
        for length in sorted(remaining.values(), reverse=True):
            (greedy_bin if sum(greedy_bin) + length <= 40 else skipped).append(length)
        swap_loads = [
            sum(greedy_bin[:-1]) + a + b
            for a, b in combinations(skipped, 2)
            if len(greedy_bin) > 1
        ]
        best_load = max(load for load in [sum(greedy_bin), *swap_loads] if load <= 40)
        assert sum(remaining.pop(index) for index in indices) == best_load
    assert not remaining


@pytest.mark.parametrize("length", [0, 11, None])
def test_best_two_fit_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        list(best_two_fit([length], 10))


def test_edge_case_rows_round_trip_across_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LOT", 500)
    rows = [*EDGE_CASE_ROWS, (1, "a " * 63), (2, "a " * 64), *[(3, "tied")] * 40]
    documents = with_clashing_columns(make_documents_df(spark, rows))
    chunks = with_clashing_columns(tokenize_and_split(documents, capacity=64))
    packed = materialize(pack_pieces(chunks, 64, estimate_max_pieces(documents, 64)))
    columns = ["doc_id", "piece", "start", "length", "token_ids"]
    assert sorted(map(repr, collect_rows(packed.select(columns)))) == sorted(
        map(repr, reference_chunks(rows, 64))
    )
    assert_contiguous_packing(packed.toPandas(), 64)
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "token_ids"))
    )
    for sequence_id, offset, token_ids in collect_rows(
        packed.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_ids)
    assert pack_pieces(tokenize_and_split(documents.limit(0))).isEmpty()


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    packed = materialize(packed_pieces(spark, sample_dir))
    chunks = reference_chunks(
        collect_rows(CorpusFolder(spark, sample_dir).documents), 2048
    )
    expected = {
        (*metadata, zlib.crc32(token_ids)): 1 for *metadata, token_ids in chunks
    }
    assert collect_unordered_rows(packed.drop("sequence_id", "offset")) == expected
    packed_pdf = packed.toPandas()
    assert_contiguous_packing(packed_pdf, 2048)
    assert packed_pdf.sequence_id.nunique() <= 1.005 * math.ceil(
        packed_pdf.length.sum() / 2048
    )
