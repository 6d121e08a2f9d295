"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

Each vector is indexed in the cell of its nearest centroid and probes the few cells nearest to it.
The number of cells grows with the square root of the vector count, so each query scans a shrinking
fraction of the data. Cosine similarities are exact; only candidate selection is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tickmart.operators.batches import (
    Columns,
    to_list_array,
    map_batches,
    result_schema,
)
from tickmart.operators.tiles import TilePair, map_tile_pairs, iter_row_chunks
from tickmart.operators.top import first_rows
from tickmart.operators.vectors import (
    FINGERPRINT,
    MATRIX_ROWS,
    Vectors,
    sum_matrices,
    pack_vectors,
    to_matrix,
    unpack_vectors,
    with_fingerprint,
)
from tickmart.schemas import COUNT, REAL, columns
from tickmart.sources.workspace import materialize


def nearest_neighbours(
    vectors: Vectors, count: int, max_centroid_bytes: int = 64_000_000
) -> DataFrame:
    """Return ``count`` neighbours per ``id``, as ``position``, ``neighbour`` and ``similarity``.

    Centroids are broadcast to every executor, so they are capped at ``max_centroid_bytes``. Beyond
    that, cells grow in size instead of number, which costs more comparisons and can change results.
    """
    schema = columns(id=vectors.id_type, neighbour=vectors.id_type, similarity=REAL)
    if vectors.count:
        find_top_k = partial(_top_k_neighbours, count=count)
        candidates_df = map_tile_pairs(
            _assign_cells(vectors, count, max_centroid_bytes), find_top_k, schema
        )
    else:
        candidates_df = vectors.rows.select("id").to(schema)
    position = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    )
    ranked_df = candidates_df.select(
        "id", position.alias("position"), "neighbour", "similarity"
    )
    return ranked_df.where(F.col("position") <= count)


def _assign_cells(vectors: Vectors, count: int, max_centroid_bytes: int) -> DataFrame:
    """Return each cell's indexed vectors (flagged ``resident``) and the queries that probe it.

    Duplicate vectors are equally good neighbours, so indexing ``count + 1`` of them is enough
    for any query.
    """
    # No cell is empty, so probing this many cells always yields enough neighbours.
    num_probes = max(count + 1, math.ceil(math.log2(vectors.count)))
    assigned_df = _with_nearest_cells(
        vectors, _fit_centroids(vectors, max_centroid_bytes), num_probes
    )
    candidates_df = first_rows(assigned_df, FINGERPRINT, count + 1, F.asc("id"))
    index_df = candidates_df.withColumns(
        {"cell": F.col("cells")[0], "resident": F.lit(True)}
    )
    queries_df = assigned_df.withColumns(
        {"cell": F.explode("cells"), "resident": F.lit(False)}
    )
    return index_df.unionByName(queries_df).drop("cells", *FINGERPRINT)


def _fit_centroids(vectors: Vectors, max_bytes: int) -> np.ndarray:
    """Seed centroids from sampled vectors, run one k-means update and drop empty cells."""
    num_cells = min(
        math.ceil(4 * math.sqrt(vectors.count)), max_bytes // (8 * len(vectors.axes))
    )
    # Prefilter so that each task does not send its own top ``num_cells`` rows to a single node.
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    sample_df = vectors.rows.where(sample_key <= (2 * num_cells + 50) / vectors.count)
    seeds = sample_df.orderBy(sample_key, "id").limit(num_cells).toArrow()
    centroids = np.vstack(
        [to_matrix(batch, vectors.axes) for batch in seeds.to_batches()]
    )
    sums, counts = _cell_totals(vectors, centroids)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    centroids = np.divide(sums, norms, out=centroids, where=norms > 0)[counts > 0]
    return centroids[_cell_totals(vectors, centroids)[1] > 0]


def _cell_totals(
    vectors: Vectors, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the vectors assigned to each cell."""
    axes = vectors.axes
    broadcast_centroids = vectors.rows.sparkSession.sparkContext.broadcast(centroids)
    shape = (len(centroids), len(axes) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape)
        for batch in batches:
            matrix = to_matrix(batch, axes)
            cell_ids = _nearest_cells(matrix, broadcast_centroids.value, 1)[:, 0]
            np.add.at(totals, cell_ids, np.column_stack([matrix, np.ones(len(matrix))]))
        non_empty_cells = np.flatnonzero(totals[:, -1])
        yield {"row": non_empty_cells, "values": to_list_array(totals[non_empty_cells])}

    totals = sum_matrices(map_batches(vectors.rows, sum_partition, MATRIX_ROWS), shape)
    return totals[:, :-1], totals[:, -1]


def _with_nearest_cells(
    vectors: Vectors, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Return the packed vectors with the ``cells`` to probe, starting with their own cell."""
    axes = vectors.axes
    broadcast_centroids = vectors.rows.sparkSession.sparkContext.broadcast(centroids)
    df = with_fingerprint(vectors.rows)
    passthrough_cols = ["id", *FINGERPRINT]

    def find_probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            cells = _nearest_cells(
                to_matrix(batch, axes), broadcast_centroids.value, num_probes
            )
            new_columns = {
                "packed": pack_vectors(batch, axes),
                "cells": to_list_array(cells),
            }
            yield {name: batch[name] for name in passthrough_cols} | new_columns

    schema = result_schema(
        df, passthrough_cols, packed=BinaryType(), cells=ArrayType(COUNT)
    )
    return materialize(map_batches(df, find_probe_cells, schema))


def _nearest_cells(matrix: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Return each row's nearest cells in order. Rounding breaks ties consistently across passes."""
    nearest = np.empty((len(matrix), min(count, len(centroids))), np.int64)
    for chunk in iter_row_chunks(np.arange(len(matrix))):
        scores = (matrix[chunk] @ centroids.T).round(9)
        for rank in range(nearest.shape[1]):
            best = nearest[chunk, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), best] = -np.inf
    return nearest


def _top_k_neighbours(meeting: TilePair, count: int) -> Iterator[Columns]:
    """Yield each query's most similar indexed vectors in the other tile, excluding self-matches."""
    matrix = np.nan_to_num(unpack_vectors(meeting.packed))
    ids = meeting.ids
    id_codes = ids.dictionary_encode().indices.to_numpy()
    for query_tile, index_tile in zip(meeting.tiles, reversed(meeting.tiles)):
        candidates = meeting.residents(index_tile)
        if not len(candidates):
            continue
        k = min(count + 1, len(candidates))
        candidate_matrix = matrix[candidates].T
        for chunk in iter_row_chunks(meeting.visitors(query_tile)):
            cosines = matrix[chunk] @ candidate_matrix
            top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
            query_idx = np.repeat(chunk, k)
            neighbour_idx = candidates[top_k].ravel()
            not_self = id_codes[query_idx] != id_codes[neighbour_idx]
            yield {
                "id": ids.take(query_idx[not_self]),
                "neighbour": ids.take(neighbour_idx[not_self]),
                "similarity": np.take_along_axis(cosines, top_k, axis=1)
                .ravel()[not_self]
                .clip(-1, 1),
            }
