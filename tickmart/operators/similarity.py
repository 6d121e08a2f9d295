"""Exact filter-and-verify similarity self-join of unit vectors, for high cosine thresholds.

1. Rotate the vectors and split them into low-dimensional blocks. If two vectors meet the
   threshold, so do their subvectors in at least one block.
2. In each block, assign each subvector to the Voronoi cell of its nearest centroid. If two
   matching subvectors fall in different cells, one is within half their distance of the boundary.
   Each subvector is therefore also replicated to every cell whose boundary is within that margin.
3. Shuffle only an id and a compact signature to those cells: one quantised byte for each leading
   rotated dimension, plus the quantisation error. Two signatures give a lower bound on the
   distance between their vectors.
4. Join the full vectors only to the few candidate pairs that this bound does not prune.

The plan is the same at any data size, and no step produces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType

from tickmart.operators.batches import Columns, to_list_array, map_batches
from tickmart.operators.components import union_labels
from tickmart.operators.tiles import TilePair, map_tile_pairs, iter_row_chunks
from tickmart.operators.vectors import Vectors, to_matrix
from tickmart.schemas import COUNT, REAL, columns
from tickmart.sources.workspace import materialize

_BLOCK_AXES = 16
# The distance over this many rotated dimensions prunes nearly all non-matching pairs.
_SCREENING_AXES = 48
# Cell assignment and within-cell comparison cost about the same when the number of cells per
# block is this factor times the square root of the vector count.
_CELLS_PER_ROOT = 2
# Widens the bounds enough to absorb floating-point error.
_TOLERANCE = 1e-5


def find_similar_pairs(vectors: Vectors, threshold: float) -> DataFrame:
    """Return each matching pair (``id_a < id_b``), its ``similarity`` and ``shared`` axis count."""
    return _verified(find_candidate_pairs(vectors, threshold), vectors, threshold)


def find_candidate_pairs(vectors: Vectors, threshold: float) -> DataFrame:
    """Return distinct pairs (``id_a < id_b``) that share a cell and pass the signature filter."""

    def generate_candidates(tile_pair: TilePair) -> Iterator[Columns]:
        for lower_idx, upper_idx, _ in _screen_pairs(
            tile_pair, np.arange(len(tile_pair.ids)), threshold
        ):
            yield {
                "id_a": tile_pair.ids.take(lower_idx),
                "id_b": tile_pair.ids.take(upper_idx),
            }

    schema = columns(id_a=vectors.id_type, id_b=vectors.id_type)
    return map_tile_pairs(
        assign_cells(vectors, threshold, _SCREENING_AXES), generate_candidates, schema
    ).distinct()


def build_similarity_edges(vectors: Vectors, threshold: float) -> DataFrame:
    """Return edges (``node > parent``) with the same connected components as all matching pairs.

    Duplicate vectors are linked without being compared. The remaining signatures cover every
    dimension, so they can also prove a match. Each task links proven matches with one edge per
    vector, which avoids a pair explosion for clusters of near-duplicates. Unproven pairs are
    verified only if they would connect separate components.
    """
    vectors, duplicate_edges_df = vectors.without_copies()

    def generate_edges(tile_pair: TilePair) -> Iterator[Columns]:
        ids = tile_pair.ids
        labels = np.arange(len(tile_pair.ids))

        def emit_pairs(
            lower_idx: np.ndarray, upper_idx: np.ndarray, proven: bool
        ) -> Iterator[Columns]:
            if len(lower_idx):
                proven_flags = np.full(len(lower_idx), proven)
                yield {
                    "id_a": ids.take(lower_idx),
                    "id_b": ids.take(upper_idx),
                    "proven": proven_flags,
                }

        for lower_idx, upper_idx, proven in _screen_pairs(tile_pair, labels, threshold):
            labels[:] = union_labels(labels, lower_idx[proven], upper_idx[proven])
            disconnected = labels[lower_idx] != labels[upper_idx]
            yield from emit_pairs(
                lower_idx[disconnected], upper_idx[disconnected], False
            )
        non_root_idx = np.flatnonzero(labels != np.arange(len(labels)))
        yield from emit_pairs(labels[non_root_idx], non_root_idx, True)

    schema = columns(id_a=vectors.id_type, id_b=vectors.id_type, proven=BooleanType())
    pairs_df = materialize(
        map_tile_pairs(
            assign_cells(vectors, threshold), generate_edges, schema
        ).distinct()
    )
    verified_df = _verified(pairs_df.where("NOT proven"), vectors, threshold)
    edge_exprs = "id_b AS node", "id_a AS parent"
    return (
        pairs_df.where("proven")
        .selectExpr(*edge_exprs)
        .union(verified_df.selectExpr(*edge_exprs))
        .union(duplicate_edges_df)
    )


def assign_cells(
    vectors: Vectors, threshold: float, signature_dims: int | None = None
) -> DataFrame:
    """Return each vector's ``id`` and ``packed`` signature per primary or neighbouring ``cell``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    axes = vectors.axes
    rotation = _rotation_matrix(len(vectors.axes))
    cells_per_block = math.ceil(_CELLS_PER_ROOT * math.sqrt(vectors.count))
    margin = _cosine_to_distance(threshold) / 2 + _TOLERANCE

    def compute_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centroids = _l2_normalise(
            np.random.default_rng(0).standard_normal((cells_per_block, _BLOCK_AXES))
        )
        for rows in (chunk for batch in batches for chunk in iter_row_chunks(batch)):
            rotated = to_matrix(rows, axes) @ rotation
            primary_cells, cell_masks = [], []
            for block, subvectors in enumerate(
                np.hsplit(rotated, rotated.shape[1] // _BLOCK_AXES)
            ):
                scores = _l2_normalise(subvectors) @ centroids.T
                nearest = scores.argmax(axis=1)
                centroid_distances = np.sqrt(
                    (2 - 2 * centroids[nearest] @ centroids.T).clip(min=0)
                )
                primary_cells.append(block * cells_per_block + nearest)
                cell_masks.append(
                    scores.max(axis=1, keepdims=True) - scores
                    <= margin * centroid_distances
                )
            row_idx, cells = np.nonzero(np.hstack(cell_masks))
            offsets = np.searchsorted(row_idx, np.arange(len(rows) + 1)).astype(
                np.int32
            )
            yield {
                "id": rows["id"],
                "packed": _encode_signatures(rotated[:, :signature_dims]),
                "homes": to_list_array(np.column_stack(primary_cells)),
                "cells": pa.ListArray.from_arrays(offsets, cells),
            }

    cell_ids_type = ArrayType(COUNT)
    schema = columns(
        id=vectors.id_type,
        packed=BinaryType(),
        homes=cell_ids_type,
        cells=cell_ids_type,
    )
    assignments_df = materialize(map_batches(vectors.rows, compute_assignments, schema))
    members_df = assignments_df.withColumn("cell", F.explode("cells"))
    return members_df.selectExpr(
        "id", "packed", "cell", "array_contains(homes, cell) AS resident"
    )


def _encode_signatures(rotated: np.ndarray) -> list[bytes]:
    """Encode each vector as a float32 scale and quantisation error, followed by int8 values."""
    scale = (
        np.abs(rotated).max(axis=1, keepdims=True, initial=_TOLERANCE) / 127
    ).astype(np.float32)
    quantised = np.rint(rotated / scale)
    error = np.linalg.norm(rotated - quantised * scale, axis=1, keepdims=True)
    header = np.hstack([scale, error]).astype("<f4").view(np.int8)
    return [row.tobytes() for row in np.hstack([header, quantised.astype(np.int8)])]


def _screen_pairs(
    tile_pair: TilePair, labels: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the lower and upper row indices of candidate pairs, and whether each is a proven match.

    Each pair includes at least one row whose primary cell is the current one. Rows with equal
    ``labels`` are not paired. The caller may update the labels during iteration.
    """
    packed = b"".join(tile_pair.packed.to_pylist())
    signatures = np.frombuffer(packed, np.int8).reshape(len(labels), -1)
    scale, error = signatures[:, :8].copy().view("<f4").T
    decoded = signatures[:, 8:] * scale[:, None]
    max_distance = _cosine_to_distance(threshold)
    sq_norms = np.einsum("ij,ij->i", decoded, decoded)

    first_tile = tile_pair.tiles[0]
    second_tile = tile_pair.tiles[-1]
    comparisons = [(tile_pair.residents(first_tile), second_tile)]
    if first_tile is not second_tile:
        comparisons.append(
            (tile_pair.residents(second_tile), tile_pair.visitors(first_tile))
        )
    for primary_idx, target_idx in comparisons:
        targets = decoded[target_idx].T
        for chunk in iter_row_chunks(primary_idx):
            sq_distances = (
                sq_norms[chunk, None]
                + sq_norms[target_idx]
                - 2 * decoded[chunk] @ targets
            )
            is_candidate = (
                sq_distances <= (max_distance + 2 * error.max()) ** 2 + _TOLERANCE
            )
            row_idx, col_idx = np.nonzero(
                is_candidate & (labels[chunk, None] != labels[target_idx])
            )
            if len(row_idx):
                left_idx = chunk[row_idx]
                right_idx = target_idx[col_idx]
                upper_bound = (
                    np.sqrt(np.abs(sq_distances[row_idx, col_idx]) + _TOLERANCE)
                    + error[left_idx]
                    + error[right_idx]
                )
                yield np.minimum(left_idx, right_idx), np.maximum(
                    left_idx, right_idx
                ), upper_bound <= max_distance


def _verified(pairs_df: DataFrame, vectors: Vectors, threshold: float) -> DataFrame:
    """Keep pairs that meet the threshold, adding their ``similarity`` and ``shared`` axis count."""
    axes = vectors.axes

    def alias_vectors(side: str) -> DataFrame:
        return vectors.rows.selectExpr(
            f"id AS id_{side}", f"struct(axes, weights) AS {side}"
        )

    def compute_similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            side_batches = (
                pa.RecordBatch.from_struct_array(batch[side]) for side in "ab"
            )
            products = np.multiply(
                *(
                    to_matrix(side_batch, axes, absent=np.nan)
                    for side_batch in side_batches
                )
            )
            yield {
                "id_a": batch["id_a"],
                "id_b": batch["id_b"],
                "similarity": np.nansum(products, axis=1).clip(max=1),
                "shared": np.isfinite(products).sum(axis=1),
            }

    schema = columns(
        id_a=vectors.id_type, id_b=vectors.id_type, similarity=REAL, shared=COUNT
    )
    joined_df = pairs_df.join(alias_vectors("a"), "id_a").join(
        alias_vectors("b"), "id_b"
    )
    return map_batches(joined_df, compute_similarity, schema).where(
        F.col("similarity") >= threshold
    )


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _rotation_matrix(num_dims: int) -> np.ndarray:
    """Build a cosine-preserving map that pads to whole blocks and spreads vectors across them."""
    padded_dims = math.ceil(num_dims / _BLOCK_AXES) * _BLOCK_AXES
    return np.linalg.qr(
        np.random.default_rng(0).standard_normal((padded_dims, num_dims))
    ).Q.T


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )
