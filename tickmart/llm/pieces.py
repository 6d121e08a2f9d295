"""A SentencePiece vocabulary as a table of pieces and path costs, with table-based decoding."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickmart.llm import arrays, text

# A merge is encoded as rank * MAX_MERGE_POSITIONS + its position in the word.
MAX_MERGE_POSITIONS = 1 << 16

# SentencePiece escapes spaces with this symbol. Pieces and texts here use plain spaces.
_SPACE_MARK = "\u2581".encode()
# SentencePiece's penalty for an unknown character, added to the cost of the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PROBE_TEXT = "  a  b\t" + "".join(map(chr, range(1, 0x2500))) + "\u3000\ufb01\uff21 "


@dataclass(frozen=True)
class PieceTable:
    """A vocabulary whose ``edges`` hold each UTF-8 ``piece``, its packed ``id`` and its ``cost``.

    Every single byte is a piece (possibly a byte fallback or unknown), so every word has a path.
    In a unigram model the cost is the negative log probability. In a BPE model it is the list of
    merges that build the piece, and greedy merging yields the segmentation whose sorted merges
    compare lowest. In both cases the minimum-cost path matches the model's own segmentation.
    """

    model: bytes
    edges: pa.Table
    by_merges: bool
    id_type: str
    surfaces: pa.Array
    joined: np.ndarray
    unknown_id: int
    leading_space: bool
    verbatim: bool

    @classmethod
    def load(cls, path: str) -> PieceTable:
        return cls.of(Path(path).read_bytes())

    @classmethod
    def of(cls, model: bytes) -> PieceTable:
        """Build the table from a serialised unigram or BPE model with no user-defined symbols."""
        processor = SentencePieceProcessor(model_proto=model)
        surfaces = []
        ids = {bytes([byte]): processor.unk_id() for byte in range(256)}
        scores = {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).encode().replace(_SPACE_MARK, b" ")
            if processor.is_byte(piece_id):
                piece = bytes([int(piece[1:-1], 16)])
                if piece not in scores:
                    ids[piece] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece = processor.decode([piece_id]).encode()
            elif not processor.is_unused(piece_id):
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
            surfaces.append(piece)

        is_bpe = not _is_unigram(processor)
        if is_bpe:
            ranks = {
                score: rank
                for rank, score in enumerate(sorted({*scores.values()})[::-1], 1)
            }
            ranks = {piece: ranks[score] for piece, score in scores.items()}
            costs = pa.array(
                [_trace_merges(piece, ranks) for piece in ids], pa.list_(pa.int64())
            )
        else:
            unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
            costs = pa.array([-scores.get(piece, unknown_score) for piece in ids])
        id_type = "<u2" if len(processor) <= 1 << 16 else "<u4"
        packed_ids = arrays.to_binary(
            np.array(list(ids.values()), id_type), np.arange(len(ids) + 1)
        )
        edges = pa.table(
            {"piece": list(ids), "id": packed_ids, "cost": costs}
        ).drop_null()

        # Mark byte pairs that are adjacent in some piece or belong to the same UTF-8 character.
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for piece in scores for pair in itertools.pairwise(piece)}:
            joinable[pair] = True
        probe = processor.normalize(_PROBE_TEXT.encode()).replace(_SPACE_MARK, b" ")
        return cls(
            model=model,
            edges=edges,
            by_merges=is_bpe,
            id_type=id_type,
            surfaces=pa.array(surfaces, pa.binary()),
            joined=joinable.ravel(),
            unknown_id=processor.unk_id(),
            leading_space=processor.normalize(b"a").startswith(_SPACE_MARK),
            verbatim=probe == f" {_PROBE_TEXT}".encode(),
        )

    def words(self, texts: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them at boundaries that no piece can span.

        A run with no such boundary is split between characters after about ``longest`` bytes.
        Returns the dictionary-encoded words and the per-text word offsets.
        """
        texts = texts.cast(pa.binary())
        if not self.verbatim:
            processor = SentencePieceProcessor(model_proto=self.model)
            texts = pa.array(
                [processor.normalize(raw) for raw in texts.to_pylist()], pa.binary()
            )
        data, offsets = arrays.from_binary(texts)
        if _SPACE_MARK in data.tobytes():
            data, offsets = arrays.from_binary(
                pc.replace_substring(texts, _SPACE_MARK, b" ")
            )
        if self.verbatim:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], 0x20)
            offsets = offsets + arrays.counts_to_offsets(non_empty)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(boundaries) > longest):
            forced_splits = np.arange(
                boundaries[word_idx] + longest, boundaries[word_idx + 1], longest
            )
            for _ in range(3):
                forced_splits -= data[forced_splits] & 0xC0 == 0x80
            is_boundary[forced_splits] = True
        return text.split_texts(data, offsets, is_boundary[1:-1])

    def stops(self, word: Column | str) -> Column:
        """Return candidate piece boundaries, from 0 to the word length, for the minimum-cost path.

        Two bytes always merge if their piece outranks all competing pieces: those that end with
        the first byte and those that start with the second. The boundary between such bytes is
        pruned. The span between two adjacent boundaries is always a piece.
        """
        if not self.by_merges:
            return F.sequence(F.lit(0), F.length(word))
        no_merge_rank = np.iinfo(np.int32).max
        # For each byte pair, the lowest rank of any piece that equals, starts with or ends with it.
        exact_ranks, prefix_ranks, suffix_ranks = np.full(
            (3, 1 << 16), no_merge_rank, np.int32
        )
        for edge in self.edges.to_pylist():
            if edge["cost"]:
                piece = edge["piece"]
                rank = edge["cost"][-1] // MAX_MERGE_POSITIONS
                head = int.from_bytes(piece[:2])
                tail = int.from_bytes(piece[-2:])
                prefix_ranks[head], suffix_ranks[tail] = min(
                    prefix_ranks[head], rank
                ), min(suffix_ranks[tail], rank)
                if len(piece) == 2:
                    exact_ranks[head] = rank

        def find_boundaries(words: pa.Array) -> pa.Array:
            data, offsets = arrays.from_binary(words)
            # Look up the merge ranks of the byte pair that spans each position.
            pairs = np.pad(data[:-1].astype(np.uint16) << 8 | data[1:], 1)
            ranks = np.stack(
                [exact_ranks[pairs], suffix_ranks[pairs], prefix_ranks[pairs]]
            )
            ranks[:, offsets] = no_merge_rank
            is_boundary = ranks[0] >= np.minimum(
                np.roll(ranks[1], 1), np.roll(ranks[2], -1)
            )
            counts = np.diff(offsets) + 1
            mask = is_boundary[arrays.concat_ranges(offsets[:-1], counts)]
            positions = arrays.concat_ranges(0, counts)[mask].astype(np.int32)
            return arrays.to_lists(
                positions,
                arrays.counts_to_offsets(mask)[arrays.counts_to_offsets(counts)],
            )

        return F.arrow_udf(find_boundaries, "array<int>")(word)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Control ids and null arrays decode to empty text."""
        table = self.without_edges()

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            slices = arrays.iter_group_slices(
                arrays.from_lists(id_lists)[1], text.CHUNK_BYTES // 2
            )
            texts = [table.spell(*arrays.from_lists(id_lists[rows])) for rows in slices]
            return pa.chunked_array(texts, pa.binary()).combine_chunks()

        return F.arrow_udf(decode_batch, "binary")(ids).cast("string")

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each group of token ids to UTF-8 bytes within a task."""
        data, byte_offsets = arrays.from_binary(self.surfaces.take(ids))
        texts = arrays.to_binary(data, byte_offsets[offsets])
        if not self.leading_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def without_edges(self) -> PieceTable:
        """Return a copy with empty ``edges`` for Python tasks, since only Spark joins use them."""
        return replace(self, edges=self.edges.schema.empty_table())


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _trace_merges(piece: bytes, ranks: Mapping[bytes, int]) -> list[int] | None:
    """Return the BPE merges that build a piece, or ``None`` if the piece is unreachable.

    The bytes of a multi-byte character merge first, with rank 0.
    """
    if len(piece) == 1:
        return []
    parts = [character.encode() for character in piece.decode()]
    offsets = list(itertools.accumulate(map(len, parts), initial=0))
    merges = [offset for offset, part in zip(offsets, parts) if len(part) > 1]
    while len(parts) > 1:
        pairs = enumerate(left + right for left, right in itertools.pairwise(parts))
        if not (candidates := [(ranks[pair], i) for i, pair in pairs if pair in ranks]):
            return None
        rank, i = min(candidates)
        merges.append(rank * MAX_MERGE_POSITIONS + offsets[i])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del offsets[i + 1]
    return merges
