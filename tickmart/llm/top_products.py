"""Exact top-k inner product search over vectors bucketed by norm (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine, so a query's score threshold implies a
local cosine threshold in each bucket. If that exceeds 1, the query skips the bucket. A high
threshold restricts individual coordinates of a match to narrow ranges, while norm-based pruning
works better for a low one. Remaining candidates are verified by their exact inner product.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames
from tickmart.sources.workspace import materialize_with_metrics

# Norms within a bucket differ by at most this factor, so there are fewer than 1,000 bands.
_BAND_RATIO = 1.1
_SEED_VECTORS = 2_048
_FOCUS_COORDINATES = 4
# Approximate cost of scoring non-contiguous candidates, relative to a dense matrix product.
_SCATTER_COST = 8
_QUERY_BATCH_SIZE = 128
# Bounds are widened by this tolerance so that floating-point error never prunes a match.
_TOLERANCE = 1e-7
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def find_top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: int = 256,
    bucket_rows: int = 8_192,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantised to
    floor(``scale`` * x), so scores are exact integers; components and scores saturate at 64 bits.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending
    ``vec_id``.

    Each task compares one bucket of about ``bucket_rows`` vectors, regardless of skew in the norms,
    with one block of about ``block_queries`` queries, and emits at most ``k`` rows per query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors with
    fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored. A query with fewer than ``k`` candidates returns all of them, so an
    empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    (vectors, _, width), (queries, num_queries, query_width) = (
        _quantise_vectors(df, scale) for df in (vectors, queries)
    )
    width, num_blocks = max(width, query_width), max(
        1, math.ceil(num_queries / block_queries)
    )

    band = F.floor(F.log(_BAND_RATIO, F.col("length") + 0.5))
    vectors = vectors.withColumn("band", band)
    bands = vectors.groupBy("band").agg(
        F.count("*").alias("rows"), F.max("length").alias("longest")
    )
    higher_band_rows = F.sum("rows").over(Window.orderBy(F.desc("band"))) - F.col(
        "rows"
    )
    num_parts = F.ceil(F.col("rows") / bucket_rows)
    band_table = bands.withColumns(
        {"parts": num_parts, "longer": higher_band_rows}
    ).toArrow()
    bands = vectors.sparkSession.createDataFrame(band_table)
    buckets = vectors.join(F.broadcast(bands), "band").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts")
    )

    # Seed each query's score threshold from the vectors with the largest norms.
    seed_count = max(_SEED_VECTORS, k + 1)
    seeds = buckets.where((F.col("longer") < seed_count) & (F.col("part") == 0))
    seeds = seeds.orderBy(F.desc("length"), "vec_id").limit(seed_count).toArrow()
    probes = (
        queries.mapInArrow(
            partial(_plan_band_probes, seeds, band_table, width, k),
            f"{queries.schema.toDDL()}, floor long, bands array<long>",
        )
        .withColumn("band", F.explode("bands"))
        .join(F.broadcast(bands), "band")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "block",
            F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(num_blocks)).cast("int"),
        )
    )
    replicated_buckets = buckets.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tile_keys = ["band", "part", "block"]
    vector_cols = queries.columns
    matches = (
        replicated_buckets.select(*tile_keys, *vector_cols)
        .groupBy(*tile_keys)
        .cogroup(probes.select(*tile_keys, *vector_cols, "floor").groupBy(*tile_keys))
        .applyInArrow(
            lambda bucket, query_block: _search_tile(bucket, query_block, width, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Vectors:
    """A matrix of integer vectors with their ``ids`` and L2 norms (``lengths``)."""

    def __init__(self, table: pa.Table | pa.RecordBatch, width: int):
        self.ids = table["vec_id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.exact = arrays.to_matrix(table["vector"], width)
        self.rounded = self.exact.astype(np.float64)
        self.directions = self.rounded / np.maximum(self.lengths, 1)[:, None]


class NormSortedBucket(Vectors):
    """Vectors sorted by descending norm, with a lazily built sorted index per coordinate."""

    def __init__(self, table: pa.Table, width: int):
        super().__init__(table.sort_by([("length", "descending")]), width)
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def search(self, queries: Vectors, min_scores: np.ndarray, k: int) -> np.ndarray:
        """Find each query's top ``k`` matches that reach its minimum score.

        Returns an array with three rows: query indices, vector ids and scores.
        """
        results = [np.empty((3, 0), np.int64)]
        for query_idx, candidate_idx in self.candidates(queries, min_scores):
            scores = self._products(queries, query_idx, candidate_idx)
            is_eligible = (scores >= min_scores[query_idx, None]) & (
                queries.ids[query_idx, None] != self.ids[candidate_idx]
            )
            if scores.shape[1] > k:
                masked_scores = np.where(is_eligible, scores, _LOWEST)
                is_eligible &= (
                    scores >= np.partition(masked_scores, -k, axis=1)[:, -k, None]
                )
            row, column = np.nonzero(is_eligible)
            matches = np.array(
                [query_idx[row], self.ids[candidate_idx][column], scores[row, column]]
            )
            matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
            results.append(
                matches[
                    :, arrays.concat_ranges(0, np.diff(arrays.runs(matches[0]))) < k
                ]
            )
        return np.concatenate(results, axis=1)

    def candidates(self, queries: Vectors, min_scores: np.ndarray) -> Iterator[tuple]:
        """Yield query and candidate indices, using the cheaper of coordinate and norm pruning."""
        if not len(self.ids):
            return
        min_norms = min_scores * (1 - _TOLERANCE) / np.maximum(queries.lengths, 1)
        candidate_counts = np.searchsorted(-self.lengths, -min_norms, "right")
        min_cosines = min_norms / max(self.lengths[0], 1)
        for row in np.flatnonzero((min_cosines > 0) & (candidate_counts > 0)):
            scan_limit = candidate_counts[row] // _SCATTER_COST
            candidate_idx = self._within_cap(
                queries.directions[row], min_cosines[row], scan_limit
            )
            if candidate_idx is not None:
                candidate_counts[row] = 0
                yield np.array([row]), candidate_idx
        remaining_idx = np.argsort(candidate_counts)[
            np.count_nonzero(candidate_counts == 0) :
        ]
        # Batch queries into one matrix product only if their candidate counts are within 2x.
        size_classes = np.log2(candidate_counts[remaining_idx]).astype(int)
        batch_offsets = arrays.runs(
            size_classes, np.arange(len(size_classes)) // _QUERY_BATCH_SIZE
        )
        for start, end in itertools.pairwise(batch_offsets):
            yield remaining_idx[start:end], slice(
                candidate_counts[remaining_idx[end - 1]]
            )

    def _within_cap(
        self, direction: np.ndarray, min_cosine: float, scan_limit: int
    ) -> np.ndarray | None:
        """Return the indices of vectors whose focus coordinates are feasible for ``min_cosine``.

        Returns None if more than ``scan_limit`` vectors would be scanned. The bounds hold because a
        match's angle to an axis differs from the query's by at most the angle between the two.
        """
        focus_axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        angles = np.arccos(direction[focus_axes].clip(-1, 1))
        max_angle = math.acos(min_cosine) + _TOLERANCE
        low = np.cos(np.minimum(angles + max_angle, math.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE
        if (axis := focus_axes[0]) not in self._sorted:
            order = np.argsort(self.directions[:, axis])
            self._sorted[axis] = order, self.directions[order, axis]
        order, values = self._sorted[axis]
        start, end = np.searchsorted(values, [low[0], high[0]])
        if end - start > scan_limit:
            return None
        coordinates = self.directions[order[start:end, None], focus_axes]
        return order[start:end][
            ((coordinates >= low) & (coordinates <= high)).all(axis=1)
        ]

    def _products(
        self, queries: Vectors, query_idx: np.ndarray, candidate_idx: np.ndarray | slice
    ) -> np.ndarray:
        if queries.lengths[query_idx].max() * self.lengths[0] < 2**52:
            return (queries.rounded[query_idx] @ self.rounded[candidate_idx].T).astype(
                np.int64
            )
        products = (
            queries.exact[query_idx].astype(object)
            @ self.exact[candidate_idx].astype(object).T
        )
        return products.clip(_LOWEST, _HIGHEST).astype(np.int64)


def _quantise_vectors(df: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """Return quantised rows (``vec_id``, ``vector``, ``length``), their count and dimension."""
    embedding = F.col("embedding").cast("array<double>")
    vector = F.transform(embedding, lambda component: F.floor(component * scale))
    quantised = frames.deduplicate_vectors(
        df.where(frames.is_finite_vector(embedding)), vector=vector
    )
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    quantised, metrics = materialize_with_metrics(
        quantised.withColumn("length", norm),
        rows=F.count("*"),
        width=F.max(F.size("vector")),
    )
    return quantised, metrics["rows"], metrics["width"] or 1


def _plan_band_probes(
    seeds: pa.Table,
    bands: pa.Table,
    width: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each query's ``floor`` (its k-th best seed score) and the ``bands`` it must probe."""
    seed_bucket = NormSortedBucket(seeds, width)
    bands = bands.sort_by([("longest", "descending")])
    for batch in batches:
        queries = Vectors(batch, width)
        min_scores = np.full(len(batch), _LOWEST)
        query_idx, _, scores = seed_bucket.search(queries, min_scores, k)
        is_kth = arrays.concat_ranges(1, np.diff(arrays.runs(query_idx))) == k
        min_scores[query_idx[is_kth]] = scores[is_kth]
        min_norms = min_scores * (1 - _TOLERANCE) / np.maximum(queries.lengths, 1)
        probe_counts = np.searchsorted(
            -bands["longest"].to_numpy(), -min_norms, "right"
        )
        probe_bands = bands["band"].to_numpy()[arrays.concat_ranges(0, probe_counts)]
        with_floor = batch.append_column("floor", pa.array(min_scores))
        yield with_floor.append_column(
            "bands",
            arrays.to_lists(probe_bands, arrays.counts_to_offsets(probe_counts)),
        )


def _search_tile(
    bucket: pa.Table, query_block: pa.Table, width: int, k: int
) -> pa.Table:
    queries = Vectors(query_block, width)
    query_idx, ids, scores = NormSortedBucket(bucket, width).search(
        queries, query_block["floor"].to_numpy(), k
    )
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": ids, "score": scores}
    )
