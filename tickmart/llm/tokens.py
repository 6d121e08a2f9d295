"""Encode texts as token ids using a ``tokenizers`` file, for the record writer and the packer."""

from __future__ import annotations

import itertools
import os
import string
import zlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tickmart.llm import arrays, text

# When a task's word cache exceeds this size, the newer half, which holds rarer words, is evicted.
_CACHE_BYTES = 24 << 20
# Uncached words are encoded in batches of this size, joined by a Unicode noncharacter.
_WORDS_PER_CALL = 256
_SEPARATOR = "\ufdd0"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Used to detect whether pre-splitting a text into words changes the tokenizer's output.
_PROBE_TEXT = "It's  so,\n\nisn't it?! U.S.A. x.com/a_b \t 12,5%\r\n e\u0301 \xa0 ΟΔΟΣ f(x);\n  of the "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its end-of-document id, sent to tasks instead of a file path."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_type(self) -> str:
        """Return the smallest little-endian NumPy dtype (16 or 32 bits) that fits every id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"


class Encoder:
    """Per-task text encoder that adds no special tokens except the end-of-document id.

    Most words in a corpus repeat, so their ids are cached. Texts are pre-split where the tokenizer
    would split them anyway: before a word's leading whitespace, and between a letter and a
    punctuation mark. If pre-splitting changes the tokenizer's output, texts are encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._end_id = vocabulary.end_id
        self._definition = vocabulary.definition
        self._tokenizer = self._new_tokenizer()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved = [token.content.encode() for token in added_tokens]
        self._letter = _build_byte_mask(string.ascii_letters.encode())
        self._mark = _build_byte_mask(string.punctuation.encode()) & ~_build_byte_mask(
            b"".join(reserved)
        )
        lead_bytes = b"".join(token[:1] for token in reserved)
        self._opens_word = ~_build_byte_mask(
            bytes(range(0x21)) + _MULTIBYTE_WHITESPACE_LEAD_BYTES + lead_bytes
        )
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._known = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )
        presplit_ids = self._by_words(pa.array([_PROBE_TEXT]))[0]
        self._cuts_hold = np.array_equal(
            presplit_ids, _encode(self._tokenizer, [_PROBE_TEXT])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened 32-bit token ids of all texts, with per-text offsets."""
        if (
            self._cuts_hold
            and _SEPARATOR.encode() not in arrays.from_binary(texts)[0].tobytes()
        ):
            ids, offsets = self._by_words(texts)
        else:
            decoded = [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.binary()).to_pylist()
            ]
            ids, offsets = _encode(self._new_tokenizer(), decoded)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _new_tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.from_binary(texts)
        split_mask = self._letter[data[:-1]] & self._mark[data[1:]]
        split_mask[:-1] |= text.is_whitespace(data[1:-1]) & self._opens_word[data[2:]]
        # Trailing whitespace never starts a word, regardless of how the next text begins.
        split_mask[offsets[offsets >= 2] - 2] = False
        words, word_offsets = text.split_texts(data, offsets, split_mask)
        packed_ids = self._ids_of(words.dictionary).take(words.indices)
        ids, id_offsets = arrays.from_binary(packed_ids, np.int32)
        return ids, id_offsets[word_offsets]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct word, tokenizing only cache misses."""
        if self._known.nbytes > _CACHE_BYTES:
            self._known = self._known[: len(self._known) // 2]
        cache_idx = arrays.find_indices(self._known["word"], distinct_words)
        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached_words))
        new_entries = pa.record_batch(
            {"word": uncached_words, "ids": self._encode_words(uncached_words)}
        )
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["ids"].take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        separator = _SEPARATOR.encode()
        joined = [
            (separator.join(batch) + separator).decode(errors="replace")
            for batch in itertools.batched(
                words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
        ]
        ids = _encode(self._tokenizer, joined)[0]
        ends = np.flatnonzero(ids == self._separator_id)
        return arrays.to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of an id array serialized as little-endian 32-bit integers."""

    def checksum(id_lists: pa.Array) -> pa.Array:
        values, offsets = arrays.from_lists(id_lists)
        values = values.astype("<i4", copy=False)
        checksums = [
            zlib.crc32(values[start:end]) for start, end in itertools.pairwise(offsets)
        ]
        return pa.array(checksums, pa.int64())

    return F.arrow_udf(checksum, "long")(ids)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode_batch_fast([sequence], add_special_tokens=False)[0]
        for sequence in texts
    )
    id_arrays = [np.array(encoding.ids, np.int32) for encoding in encodings]
    ids = np.concatenate([np.empty(0, np.int32), *id_arrays])
    return ids, arrays.counts_to_offsets([len(id_array) for id_array in id_arrays])


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
