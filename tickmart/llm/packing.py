"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each piece goes into the open sequence with the tightest fit. The number of open sequences is
capped, and the fullest is closed when another is needed (Csirik and Johnson, 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames, text
from tickmart.llm.tokens import Encoder, Vocabulary

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long"
_OUTPUT_IDS = 1 << 20


class OpenBins:
    """Tracks up to ``limit`` open bins. Bitset bit ``n`` is set if a bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open = self.used = 0
        self._spaces = 0
        self._by_space: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the offset within it."""
        if candidate_bits := self._spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.used
            self.used += 1
        if remaining := free_space - length:
            if self.open == self.limit:
                self._take(_lowest_set_bit(self._spaces))
            self._by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    open_bins: int = 4_096,
    lane_documents: int = 8_192,
) -> DataFrame:
    """Tokenize each document in full and pack it into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``
    within the document, ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids``.

    Pieces are hash-partitioned into lanes of about ``lane_documents`` documents. Each lane streams
    through a packer with ``open_bins`` bins, longest piece first, so that short pieces fill the
    remaining gaps. Ties are broken by ``doc_id`` and content, so the result is deterministic
    regardless of input partitioning or retries.

    A null or empty text produces one piece containing only the end token. Rows with null or
    duplicate ids are packed too. Other columns are ignored, and empty input returns no rows.
    """
    if min(capacity, open_bins, lane_documents) < 1:
        raise ValueError("capacity, open_bins and lane_documents must be positive.")
    docs = text.select_id_and_text(docs)
    id_type = vocabulary.id_type()
    lanes = max(1, math.ceil(docs.count() / lane_documents))
    pieces = docs.mapInArrow(
        partial(_split_into_pieces, vocabulary, id_type, capacity),
        f"{_PIECE_SCHEMA}, ids binary",
    )
    lane_id = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(lanes)).cast("int")
    return frames.map_numbered_groups(
        pieces.withColumn("lane", lane_id),
        "lane",
        lanes,
        partial(_pack_lane, id_type, capacity, open_bins, lanes),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long, ids array<int>",
        *[F.desc("length"), "doc_id", "piece", "start", "ids"],
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``lengths`` for attention masks.

    The number of tokens in each group is bounded by the sequence capacity.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "flatten(parts.ids) AS ids",
        )
    )


def _split_into_pieces(
    vocabulary: Vocabulary,
    id_type: str,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for chunk in text.iter_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        doc_lengths = np.diff(offsets)
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_idx = arrays.concat_ranges(0, n_pieces)
        ends = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": arrays.to_binary(
                    ids.astype(id_type), arrays.counts_to_offsets(ends - starts)
                ),
            }
        )


def _pack_lane(
    id_type: str,
    capacity: int,
    open_bins: int,
    lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bins = OpenBins(capacity, open_bins)
    for batch in batches:
        lengths, lane_id = batch["length"].to_pylist(), batch["lane"][0].as_py()
        for rows in arrays.iter_group_slices(
            arrays.counts_to_offsets(lengths), _OUTPUT_IDS
        ):
            bin_ids, offsets = np.array(
                [bins.place(length) for length in lengths[rows]]
            ).T
            ids, id_offsets = arrays.from_binary(batch["ids"][rows], id_type)
            yield (
                batch[rows]
                .drop_columns(["ids", "lane"])
                .append_column("sequence_id", pa.array(bin_ids * lanes + lane_id))
                .append_column("offset", pa.array(offsets))
                .append_column("ids", arrays.to_lists(ids.astype(np.int32), id_offsets))
            )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
