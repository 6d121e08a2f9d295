"""Near-duplicate embedding detection with spherical-cap filters.

A filter is a direction, and a vector passes it if their cosine similarity exceeds a cutoff (Becker,
Ducas, Gama and Laarhoven, 2016). With many more filters than vectors, only similar vectors share a
filter. The directions form a random product code, so a vector's matching filters can be enumerated
without scanning the rest.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, frames
from tickmart.operators.components import find_component_roots, union_labels
from tickmart.operators.lookup import LookupTable
from tickmart.sources.workspace import materialize, materialize_with_metrics

_FILTERS_PER_VECTOR = 256
_MAX_SUBCODE_SIZE = 1_024
# Pad vectors to at least this many dimensions, so that caps are wide enough to overlap.
_MIN_WIDTH = 48
_TRIAL_PAIRS = 4_000
_MIN_HIT_RATE = 0.05
_DECODE_ROWS = 1_024
_SMALLEST_TILE, _LARGEST_TILE = 256, 2_048


@dataclass(frozen=True)
class ProductCodes:
    """Independent random product codes, seeded by index so that tasks can regenerate them.

    Each code rotates the space and splits it into ``blocks``, each with ``size`` random codewords.
    Every combination of one codeword per block is a filter direction. A vector passes the filter if
    their cosine similarity exceeds ``limit``.
    """

    width: int
    blocks: int
    size: int
    limit: float = 0.0
    codes: int = 1

    @classmethod
    def tuned(
        cls, width: int, n_vectors: int, threshold: float, miss_rate: float
    ) -> ProductCodes:
        """Tune codes to miss about ``miss_rate`` of the pairs at ``threshold``, and fewer above it.

        Rotations are random, so the miss rate depends only on a pair's angle and can be estimated
        from synthetic pairs for any dataset.
        """
        n_filters = _FILTERS_PER_VECTOR * max(n_vectors, 1)
        blocks = max(3, math.ceil(math.log(n_filters, _MAX_SUBCODE_SIZE)))
        width = blocks * math.ceil(max(width, _MIN_WIDTH) / blocks)
        samples = np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, width))
        a, orthogonal = map(unit_rows, samples)
        orthogonal = unit_rows(
            orthogonal - a * (a * orthogonal).sum(axis=1, keepdims=True)
        )
        b = threshold * a + math.sqrt(1 - threshold**2) * orthogonal

        trial = cls(width, blocks, math.ceil(n_filters ** (1 / blocks)))
        while True:
            codewords = trial._words(0)
            trial = replace(
                trial, limit=np.median(sum((a @ w).max(axis=1) for w in codewords))
            )
            (rows_a, filters_a), (rows_b, filters_b) = (
                trial._decode(x, codewords) for x in (a, b)
            )
            is_hit = np.isin(
                filters_a * _TRIAL_PAIRS + rows_a, filters_b * _TRIAL_PAIRS + rows_b
            )
            hit_rate = len(np.unique(rows_a[is_hit])) / _TRIAL_PAIRS
            if hit_rate >= _MIN_HIT_RATE:
                return replace(
                    trial, codes=math.ceil(math.log(miss_rate, 1 - hit_rate))
                )
            trial = replace(trial, size=math.ceil(trial.size / 2))

    def passed(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, filter IDs) for every filter each unit vector passes."""
        for code_id in range(self.codes):
            codewords = self._words(code_id)
            for start in range(0, len(vectors), _DECODE_ROWS):
                rows, filters = self._decode(
                    vectors[start : start + _DECODE_ROWS], codewords
                )
                yield start + rows, filters * self.codes + code_id

    def _words(self, code_id: int) -> np.ndarray:
        """Return each block's codewords as columns, rotated back and scaled for unit directions."""
        rng = np.random.default_rng([1, code_id])
        rotation = np.linalg.qr(rng.normal(size=(self.width, self.width)))[0]
        bases = np.split(rotation / math.sqrt(self.blocks), self.blocks, axis=1)
        shape = self.size, self.width // self.blocks
        return np.array(
            [basis @ unit_rows(rng.normal(size=shape)).T for basis in bases]
        )

    def _decode(
        self, vectors: np.ndarray, codewords: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode vectors, pruning codeword prefixes that can no longer reach ``limit``."""
        scores = vectors @ codewords
        max_scores = scores.max(axis=2)
        loss_budget = max_scores.sum(axis=0) - self.limit
        rows = np.flatnonzero(loss_budget >= 0)
        filters = np.zeros(len(rows), np.int64)
        slack = loss_budget[rows]
        for losses in max_scores[:, :, None] - scores:
            vector_idx, word = np.nonzero(losses <= loss_budget[:, None])
            counts = np.bincount(vector_idx, minlength=len(vectors))
            parent = np.repeat(np.arange(len(rows)), counts[rows])
            word = word[
                arrays.concat_ranges(
                    arrays.counts_to_offsets(counts)[rows], counts[rows]
                )
            ]
            margin = slack[parent] - losses[rows[parent], word]
            parent = parent[margin >= 0]
            word = word[margin >= 0]
            slack = margin[margin >= 0]
            rows = rows[parent]
            filters = filters[parent] * self.size + word
        return rows, filters


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives. The false negative rate is about ``miss_rate`` at the threshold,
    much lower for closer pairs, and zero for exact duplicates. If ``within`` is set, only vectors
    with equal, non-null values in that column are compared. Returns one row per vector with
    ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (minimum ID in the
    connected component) and ``kept`` (true for the vector with that ID).

    Exact duplicates are collapsed before comparison. Large filter buckets are verified in tiles of
    bounded size, which emit link counts and a spanning forest instead of pairs.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links.
    Shorter vectors are zero-padded. Rows with a null ID are dropped, and duplicate IDs resolve to
    the maximum row. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1], and miss_rate in (0, 1).")
    embedding = F.col("embedding").cast("array<double>")
    label = F.lit(0) if within is None else F.col(within)
    is_valid = frames.is_finite_vector(embedding) & F.exists(
        embedding, lambda x: x != 0
    )
    deduped_df = frames.deduplicate_vectors(
        vectors,
        vector=F.when(is_valid & label.isNotNull(), embedding),
        label=F.xxhash64(label),
    )
    with frames.eager_shuffle_cleanup(vectors.sparkSession):
        members, metrics = materialize_with_metrics(
            _with_duplicate_classes(materialize(deduped_df)),
            count=F.count_if(F.col("vector").isNotNull()),
            width=F.max(F.array_size("vector")),
        )
        codes = ProductCodes.tuned(
            metrics["width"] or 1, metrics["count"], threshold, miss_rate
        )
        distinct = members.where("vector IS NOT NULL").select(
            "vec_id", "label", "copies", "vector"
        )
        links_df = materialize(
            _tiles(distinct, codes).mapInArrow(
                partial(_verify_tiles, codes.width, threshold),
                "node long, parent long, links long",
            )
        )
        roots = find_component_roots(
            links_df.where("node > parent").select("node", "parent")
        )
        link_counts = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        components = link_counts.join(roots, "node", "left").withColumnRenamed(
            "node", "class_id"
        )
        class_lookup = LookupTable(components, ["class_id"])
    return class_lookup.attach(
        members.select("vec_id", "class_id", "copies"), "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(root, class_id) AS component_id",
        "vec_id = coalesce(root, class_id) AS kept",
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _with_duplicate_classes(df: DataFrame) -> DataFrame:
    """Add ``class_id`` and ``copies`` for exact duplicates. Only the lowest ID keeps its vector."""
    hash_cols = ["first_hash", "second_hash"]
    hashes = {name: F.xxhash64(F.lit(name), "label", "vector") for name in hash_cols}
    hashed_df = df.withColumns(hashes)
    classes = (
        hashed_df.where("vector IS NOT NULL")
        .groupBy(*hash_cols)
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    )
    return (
        LookupTable(classes.where("copies > 1"), hash_cols)
        .attach(hashed_df, "left")
        .selectExpr(
            "vec_id",
            "label",
            "coalesce(class_id, vec_id) AS class_id",
            "coalesce(copies, 1) AS copies",
            "if(vec_id = coalesce(class_id, vec_id), vector, NULL) AS vector",
        )
    )


def _tiles(distinct_vectors: DataFrame, codes: ProductCodes) -> DataFrame:
    """Return the vectors that share a filter, partitioned and sorted by comparison tile.

    Only IDs are shuffled until a filter is known to be shared. Each filter's vectors are
    hash-partitioned into parts, and each pair of parts forms a tile.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = unit_rows(arrays.to_matrix(batch["vector"], codes.width))
            for rows, filters in codes.passed(unit_vectors):
                matches = batch.select(["vec_id", "label"]).take(rows)
                yield matches.append_column("filter", pa.array(filters))

    postings = materialize(
        distinct_vectors.mapInArrow(
            build_postings, "vec_id long, label long, filter long"
        )
    )
    shared_filters = postings.groupBy("label", "filter").count().where("count > 1")
    # Larger tiles replicate each vector less; smaller ones spread a skewed bucket over more tasks.
    rows_per_part = F.greatest(8 * F.sqrt("count"), F.lit(_SMALLEST_TILE))
    n_parts = F.ceil(F.col("count") / F.least(rows_per_part, F.lit(_LARGEST_TILE)))
    shared_filters = shared_filters.select("label", "filter", n_parts.alias("parts"))
    filters_by_vector = (
        LookupTable(shared_filters, ["label", "filter"])
        .attach(postings)
        .groupBy("vec_id")
        .agg(F.collect_list(F.struct("filter", "parts")).alias("shared"))
    )
    tile_keys = ["label", "filter", "low", "high"]
    return (
        distinct_vectors.join(filters_by_vector, "vec_id")
        .select("*", F.col("shared.filter").alias("filters"), F.inline("shared"))
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .select(*tile_keys, "part", "vec_id", "copies", "filters", "vector")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "vec_id")
    )


def _verify_tiles(
    width: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        _verify_tile(tile, width, threshold) for tile in _iter_complete_tiles(batches)
    )
    for chunk in itertools.batched(results, 256):
        yield pa.record_batch(
            list(np.concatenate(chunk, axis=1)), ["node", "parent", "links"]
        )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = arrays.runs(
            *(batch[key].to_numpy() for key in ("label", "filter", "low", "high"))
        )
        for start, end in itertools.pairwise(bounds[:-1]):
            yield batch[start:end]
        pending = [batch[bounds[-2] :]]
    yield from pending


def _verify_tile(tile: pa.RecordBatch, width: int, threshold: float) -> np.ndarray:
    """Return each linked vector's ID, minimum connected ID and link count within this tile.

    To avoid double counting, a pair is counted only in its lowest shared filter.
    """
    ids, parts, copies = (
        tile[name].to_numpy() for name in ("vec_id", "part", "copies")
    )
    low, high, filter_id = (tile[name][0].as_py() for name in ("low", "high", "filter"))
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    filters, offsets = arrays.from_lists(tile["filters"])
    lower_filters, columns = np.unique(
        filters[filters < filter_id], return_inverse=True
    )
    membership = np.zeros((len(tile), len(lower_filters)), np.float32)
    membership[arrays.offsets_to_group_ids(offsets)[filters < filter_id], columns] = 1
    if membership.all(axis=0).any():
        return np.empty((3, 0), np.int64)

    unit_vectors = unit_rows(arrays.to_matrix(tile["vector"], width))
    is_match = (membership[left] @ membership[right].T == 0) & (
        unit_vectors[left] @ unit_vectors[right].T >= threshold
    )
    if low == high:
        is_match = np.triu(is_match, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_match @ copies[right]
    link_counts[right] += copies[left] @ is_match
    left_idx, right_idx = np.nonzero(is_match)
    roots = union_labels(np.arange(len(tile)), left[left_idx], right[right_idx])
    return np.array([ids, ids[roots], link_counts])[:, link_counts > 0]
