"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from advancebook.llm.batches import as_bytes, split_batches, broadcast_with_code

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_BATCH = 4 * 1024**2
MAX_CACHED_WORDS = 900_000
WORDS_PER_CALL = 200

# Word-by-word encoding is assumed to be safe if it matches whole-text encoding on this text.
_PROBE_TEXT = b" A word,\ttwo  words!? \n\n 3 4 it's a-b(c)\r\n\x0b\x0c. end.\nNext "


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, if words are encoded independently.

    Most words in a text are cache hits, which makes encoding about ten times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each UTF-8 text as little-endian 32-bit token ids, without special tokens."""
        if self._works_by_words:
            return self._encode_by_words(texts)
        return [self._encode_whole(text) for text in texts.to_pylist()]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_words(self) -> bool:
        return self._encode_by_words(pa.array([_PROBE_TEXT])) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    @cached_property
    def _byte_classes(self) -> bytes:
        """Lookup table for ``bytes.translate``: s for whitespace, l for letters, p for punctuation."""
        reserved_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        classes = {
            **dict.fromkeys(string.whitespace, "s"),
            **dict.fromkeys(string.ascii_letters, "l"),
            **dict.fromkeys(set(string.punctuation) - set(reserved_chars), "p"),
        }
        return "".join(classes.get(chr(byte), "-") for byte in range(256)).encode()

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_by_words(self, texts: pa.Array) -> list[bytes]:
        if len(self._words) > MAX_CACHED_WORDS:
            # Common words are cached early, so evict the newer half.
            half = MAX_CACHED_WORDS // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        num_cached = len(self._words)
        words = self._split(texts)
        # Dictionary encoding preserves first-seen order, so new words come after the cached ones.
        dict_encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_word_ids = [
            self._encode_words(self._words[start : start + WORDS_PER_CALL])
            for start in range(num_cached, len(self._words), WORDS_PER_CALL)
        ]
        self._word_ids = pa.concat_arrays([self._word_ids, *new_word_ids])
        ids = pa.ListArray.from_arrays(
            words.offsets, self._word_ids.take(dict_encoded.indices[num_cached:])
        )
        return pc.binary_join(ids, pa.scalar(b"")).to_pylist()

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Split before the last byte of each whitespace run and where punctuation follows a letter."""
        joined = b"".join(texts.to_pylist())
        text_starts = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
        classes = np.frombuffer(joined.translate(self._byte_classes), np.uint8)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[:-2] = (classes[:-1] == ord("s")) & (classes[1:] != ord("s"))
        is_boundary[1:-1] |= (classes[:-1] == ord("l")) & (classes[1:] == ord("p"))
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_starts), _to_binary_array(joined, offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        starts = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return _to_binary_array(
            np.array(encoding.ids, ID_TYPE).tobytes(), starts * ID_TYPE.itemsize
        )


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    A null or empty text yields one chunk containing only ``eos_id``. Every row is treated as a
    document, even if its id is null or duplicated. Only ``doc_id`` and ``text`` are read.

    Args:
        tokenizer_file: A ``tokenizers`` JSON file, read on the driver and broadcast to executors.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length`` and ``token_ids`` (packed little-endian 32-bit integers).
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    # Python workers keep broadcast values between tasks, so the word cache is reused too.
    encoder = broadcast_with_code(
        documents.sparkSession, CachingEncoder(tokenizer_json)
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_chunk = capacity * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_BATCH):
            encoded = [ids + eos_bytes for ids in encoder.value.encode(batch["text"])]
            # The worker stays alive alongside the executor, and Arrow would retain its peak memory.
            pa.default_memory_pool().release_unused()
            row_indices, chunk_indices, chunks = zip(
                *(
                    (
                        row_index,
                        offset // bytes_per_chunk,
                        ids[offset : offset + bytes_per_chunk],
                    )
                    for row_index, ids in enumerate(encoded)
                    for offset in range(0, len(ids), bytes_per_chunk)
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                    "piece": pa.array(chunk_indices, pa.int32()),
                    "start": np.array(chunk_indices, np.int64) * capacity,
                    "length": pa.array(
                        [len(chunk) // ID_TYPE.itemsize for chunk in chunks]
                    ),
                    "token_ids": pa.array(chunks, pa.binary()),
                }
            )

    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", as_bytes("text")).mapInArrow(
        tokenize_batches,
        f"doc_id {doc_id_type}, piece int, start long, length long, token_ids binary",
    )
