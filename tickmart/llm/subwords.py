"""Hashed subword features for the text classifiers, supporting any Unicode script."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tickmart.llm import arrays, text

_BOUNDARY = 1


class Tokens:
    """Dictionary-encoded tokens from splitting texts after each ASCII whitespace character.

    Features are computed once per distinct token. ``codes`` holds each token's index in
    ``distinct``, and ``offsets`` delimits each text's tokens. Within a token, a word is a
    lowercased run of letters and combining marks.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.from_binary(texts)
        tokens, self.offsets = text.split_texts(
            data, offsets, text.is_whitespace(data[:-1])
        )
        self.distinct = tokens.dictionary
        self.codes = tokens.indices.to_numpy()

        data, offsets = arrays.from_binary(self.distinct)
        delimited = (
            np.insert(np.maximum(data, 1), offsets, 0)
            .tobytes()
            .decode(errors="replace")
        )
        code_points = np.frombuffer(delimited.lower().encode("utf-32-le"), "<u4")
        alphabet = np.flatnonzero(np.bincount(code_points))
        categories = np.zeros(alphabet[-1] + 1, np.uint8)
        categories[alphabet] = [
            ord(unicodedata.category(chr(code_point))[0]) for code_point in alphabet
        ]
        categories = categories[code_points]
        self._in_word = (categories == ord("L")) | (categories == ord("M"))
        self._points = np.where(self._in_word, code_points, _BOUNDARY).astype(np.uint64)
        self._token = np.cumsum(code_points == 0, dtype=np.int32) - 1
        self.letters = np.bincount(
            self._token[categories == ord("L")], minlength=len(self.distinct)
        )

    def subwords(
        self, shortest: int, longest: int, prefixes_only: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct-token indices and hashes of the character n-grams of each length.

        Leading and trailing word boundaries count as characters.
        """
        in_word = self._in_word
        precedes_word = in_word[1:] & ~in_word[:-1]
        ends = np.flatnonzero(
            precedes_word if prefixes_only else precedes_word | in_word[:-1]
        )
        token_idx = self._token[ends]
        hashes = self._points[ends]
        if shortest == 1:
            yield token_idx[in_word[ends]], arrays.mix64(hashes[in_word[ends]])
        for length in range(2, longest + 1):
            ends = ends + 1
            hashes = hashes * arrays.GOLDEN_GAMMA + self._points[ends]
            if length >= shortest:
                yield token_idx, arrays.mix64(hashes)
            can_extend = in_word[ends]
            ends = ends[can_extend]
            token_idx = token_idx[can_extend]
            hashes = hashes[can_extend]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by distinct token, over the tokens of each text."""
        return arrays.group_sums(values[self.codes], self.offsets)


class FeatureLists:
    """Lookup table from each distinct token to its features."""

    def __init__(self, tokens: Tokens, parts: Iterable[tuple[np.ndarray, np.ndarray]]):
        token_idx, features = map(np.concatenate, zip(*parts, strict=True))
        self.features = features[np.argsort(token_idx, kind="stable")]
        self.counts = np.bincount(token_idx, minlength=len(tokens.distinct))
        self._starts = arrays.counts_to_offsets(self.counts)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Return the features of the given token codes, concatenated in order."""
        return self.features[
            arrays.concat_ranges(self._starts[codes], self.counts[codes])
        ]
