from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import components, embeddings
from tickmart.llm import queries
from tickmart.llm.cap_filters import (
    ProductCodes,
    find_near_duplicate_vectors,
    unit_rows,
)


def reference_groups(
    matrix: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    roots = components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (row, adjacency[row].sum() - 1, root, row == root)
        for row, root in roots.items()
    ]


def get_filter_assignments(
    codes: ProductCodes, vectors: np.ndarray
) -> set[tuple[int, int]]:
    return {
        pair for rows, filters in codes.passed(vectors) for pair in zip(rows, filters)
    }


def test_list_decoding_returns_exactly_the_directions_above_limit():
    codes = ProductCodes(width=12, blocks=3, size=6, limit=0.4)
    codewords = codes._words(0)
    directions = np.array(
        [sum(choice) for choice in itertools.product(*codewords.transpose(0, 2, 1))]
    )
    np.testing.assert_allclose(np.linalg.norm(directions, axis=1), 1)
    vectors = unit_rows(np.random.default_rng(0).normal(size=(300, 12)))
    expected = set(zip(*np.nonzero(vectors @ directions.T >= 0.4)))
    assert get_filter_assignments(codes, vectors) == expected and len(expected) > 1_000


@pytest.mark.parametrize(
    ("vectors", "threshold"), [(10**3, 0.98), (10**9, 0.98), (10**4, 0.8)]
)
def test_pairs_at_threshold_share_a_filter_and_orthogonal_pairs_do_not(
    vectors, threshold
):
    codes = ProductCodes.tuned(64, vectors, threshold, 0.01)
    rng = np.random.default_rng(5)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1_000, codes.width, 2)))[
        0
    ].transpose(2, 0, 1)
    base_filters = get_filter_assignments(codes, base)
    similar_filters = get_filter_assignments(
        codes, threshold * base + math.sqrt(1 - threshold**2) * orthogonal
    )
    assert len({row for row, _ in base_filters & similar_filters}) >= 975
    assert (
        len(
            {row for row, _ in base_filters & get_filter_assignments(codes, orthogonal)}
        )
        <= 5
    )


def test_link_counts_and_components_match_brute_force(spark, either_plan):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(300, 32))
    # A near-duplicate cluster on both sides of the threshold, exact duplicates, pairs, and a chain.
    cluster = centres[0] + rng.normal(size=(400, 32)) * rng.uniform(0.02, 0.2, (400, 1))
    pairs = (centres[1:100] + rng.normal(0, 0.19, (99, 32))) * rng.lognormal(
        size=(99, 1)
    )
    angles = np.arange(15)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    matrix = rng.permutation(
        np.vstack([centres, cluster, cluster[:50], [cluster[0]] * 150, pairs, chain])
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    vectors = embeddings(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    )
    actual = find_near_duplicate_vectors(vectors, 0.98, within="label", miss_rate=1e-7)
    assert sorted(actual.collect()) == reference_groups(matrix, labels, 0.98)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    unmatched_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
    ]
    similar_rows = [(1, [1.0, 0.0], 1), (2, [1e300], 1), (3, [1e-300, 1e-303, 0.0], 1)]
    vectors = embeddings(
        spark, [*similar_rows, *similar_rows, *unmatched_rows, (None, [1.0, 0.0], 1)]
    )
    assert sorted(
        find_near_duplicate_vectors(vectors, 0.98, within="label").collect()
    ) == [
        *((vec_id, 2, 1, vec_id == 1) for vec_id, _, _ in similar_rows),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in unmatched_rows),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, []), 0.98).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    table = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values("vec_id")
    expected = reference_groups(
        np.stack(table.embedding).astype(float), table.label.to_numpy(), 0.98
    )
    assert (
        sorted(queries.near_duplicate_embeddings(spark, sample_dir).collect())
        == expected
    )
