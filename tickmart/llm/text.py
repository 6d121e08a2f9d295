"""Utilities for processing whole texts in size-limited chunks and hashing their words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays

# NumPy processing uses tens of bytes per byte of text, so tasks work in small chunks.
CHUNK_BYTES = 2 << 20

# Spark's default batch sizes suit short rows. With text columns, each buffer between the file scan
# and the Python worker would take tens of megabytes. These settings only affect memory usage.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": 7 << 20,
}

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null texts become empty.

    Evaluation is lazy, so ``SMALL_BATCH_CONF`` is applied for the rest of the session. Keys that
    are already set are not overridden.
    """
    conf = docs.sparkSession.conf
    for key, value in SMALL_BATCH_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``max_bytes`` of text. An oversized text gets its own chunk."""
    for batch in batches:
        for row_slice in arrays.iter_group_slices(
            arrays.from_binary(batch["text"])[1], max_bytes
        ):
            yield batch[row_slice]
    # Workers are reused across tasks and would otherwise retain their peak memory while idle.
    pa.default_memory_pool().release_unused()


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF, treating null texts as empty."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = list(iter_chunks([pa.record_batch({"text": texts})]))
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in chunks] or [func(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(F.coalesce(text_col, F.lit("")))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between the adjacent bytes marked by ``split_mask``, preserving every byte.

    Returns the dictionary-encoded segments and their per-text offsets.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


class Words:
    """Words from splitting texts on ASCII whitespace, with ASCII letters lowercased.

    ``offsets`` delimits each text's words.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = arrays.from_binary(pc.ascii_lower(texts))
        # Insert a space before each text, and eight after the last to keep 8-byte reads in bounds.
        padded = np.insert(data, np.append(text_offsets, [len(data)] * 7), 0x20)
        is_space = is_whitespace(padded)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hash_sums = arrays.mix64(self._read(self._starts, self._lengths))
        long_word_idx = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        byte_offsets = 8 * arrays.concat_ranges(1, tail_counts)
        tail_blocks = self._read(
            self._starts[word_idx] + byte_offsets,
            self._lengths[word_idx] - byte_offsets,
        )
        tail_blocks = arrays.mix64(
            tail_blocks + byte_offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        hash_sums[long_word_idx] += arrays.group_sums(
            tail_blocks, arrays.counts_to_offsets(tail_counts)
        )
        return hash_sums + self._lengths.view(np.uint64) * arrays.GOLDEN_GAMMA

    def endings(self, num_bytes: int) -> np.ndarray:
        """Return the last ``num_bytes`` bytes of each word, packed into an integer."""
        lengths = np.minimum(self._lengths, num_bytes)
        return self._read(self._starts + self._lengths - lengths, lengths)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
