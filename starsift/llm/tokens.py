"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm.arrays import segment_bounds, concat_ranges
from starsift.llm.frames import share
from starsift.llm.texts import to_binary_array, chunks, flatten_bytes

PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 22
_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED = 40
_WORDS_PER_CALL = 256
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE = " It's 12 o'clock,\tisn't  it?\r\nOui,\x0bc'est\x0cça. OK, Yes. "


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of ``max_length``. The last may be shorter.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` encoded
    as little-endian 32-bit integers. ``tokenizer_file`` is the path to a Hugging Face tokenizers JSON file
    on the submitting machine.

    A null or empty text yields only ``end_id``. Rows with a null or duplicate ``doc_id`` are processed
    normally, other columns are ignored, and empty input yields no pieces.
    """
    encoder = share(
        documents.sparkSession, CachingEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], _CHUNK_BYTES, len(batch))
        ):
            ids, bounds = encoder.value.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // max_length)
            rows, pieces = np.repeat(np.arange(len(chunk)), n_pieces), concat_ranges(
                np.zeros_like(n_pieces), n_pieces
            )
            lengths = np.minimum(n_tokens[rows] - pieces * max_length, max_length)
            columns = [
                chunk["doc_id"].take(rows),
                pieces.astype(np.int32),
                pieces * max_length,
                lengths,
            ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch(
                [*columns, to_binary_array(ids, segment_bounds(lengths))], names
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


class CachingEncoder:
    """A tokenizer with a bounded cache of token ids per word.

    Caching requires whitespace-insensitive tokenization. If a word's ids are also independent of case and of a
    trailing period or comma, those variants share one cache entry. A probe text detects which conditions hold.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered: dict[str, bytes] = {}
        probe = _PROBE + " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        expected = self._encode_texts([probe])[0]
        words = pa.array(probe.split())
        self.by_word = b"".join(self._recall(words).to_pylist()) == expected
        self.by_stem = b"".join(self._recall_by_stem(words).to_pylist()) == expected

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = texts.fill_null("")
        if self.by_word:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            encoded = (self._recall_by_stem if self.by_stem else self._recall)(
                words.dictionary
            )
            data, word_bounds = flatten_bytes(encoded.take(words.indices))
            bounds = word_bounds[word_lists.offsets.to_numpy()]
        else:
            data, bounds = flatten_bytes(
                pa.array(self._encode_texts(texts.to_pylist()), pa.large_binary())
            )
        return data.view(ID_TYPE), bounds // ID_TYPE.itemsize

    def _recall_by_stem(self, words: pa.Array) -> pa.Array:
        is_plain_word = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain_word, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words
        )
        is_trimmed = pc.less(pc.binary_length(stems), pc.binary_length(words))
        punctuation = pc.if_else(is_trimmed, pc.utf8_slice_codeunits(words, -1), "")
        parts = (part.dictionary_encode() for part in (stems, punctuation))
        return pc.binary_join_element_wise(
            *(self._recall(part.dictionary).take(part.indices) for part in parts), b""
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if len(self.remembered) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self.remembered = dict(
                islice(self.remembered.items(), _REMEMBERED_WORDS * 3 // 4)
            )
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = list(map(self.remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses, self._encode_words(words[cache_misses].tolist())
        ):
            encoded[index] = ids
            if len(words[index]) <= _LONGEST_REMEMBERED:
                self.remembered[words[index]] = ids
        return pa.array(encoded, pa.binary())

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            bounds = (
                ID_TYPE.itemsize
                * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (ids[start:end] for start, end in zip(bounds, bounds[1:]))

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
