from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import embeddings, run_sql
from tests.support import assert_same_rows
from tickmart.llm import queries, queries_sql
from tickmart.llm.top_products import (
    NormSortedBucket,
    Vectors,
    find_top_k_inner_products,
)


def reference_top_k(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    def quantize(vector_rows: list[tuple]) -> dict[int, list[int]]:
        valid_vectors = [
            (vec_id, [math.floor(256 * x) for x in vector])
            for vec_id, vector, _ in vector_rows
            if None not in (vec_id, vector)
            if all(x is not None and math.isfinite(x) for x in vector)
        ]
        return dict(sorted(valid_vectors))

    matches, vectors = [], quantize(rows)
    for query_id, query in quantize(query_rows).items():
        scores = [
            (
                -max(
                    min(sum(x * y for x, y in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        matches += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return matches


@pytest.mark.parametrize(("width", "spread"), [(3, 0.02), (24, 1.0)])
def test_top_k_search_matches_brute_force(spark, width, spread):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(3_000, width))
    matrix *= rng.lognormal(0, spread, (3_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[rng.random(3_000) < 1 / 3] = matrix[0]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(matrix.tolist())]
    vectors_df = embeddings(spark, rows)
    result_df = find_top_k_inner_products(
        vectors_df,
        vectors_df.where("vec_id % 40 = 0"),
        5,
        bucket_rows=700,
        block_queries=30,
    )
    assert sorted(result_df.collect()) == reference_top_k(rows, rows[::40], 5)


@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_vectors_match_brute_force(spark, k):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [1.0],
        [1.0],
        [-2.0, 0.5],
    ]
    edge_cases += [
        [0.001, -0.001, 3.0],
        [1e6 + 0.01, 1e6],
        [1e6, 1e6 + 0.02],
        [1e12, 1.0],
        [-1e12],
        [2e12],
    ]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(edge_cases, -4)]
    rows += [(None, [9.0], None), (2, [1.0], None), (3, [1.5], None)]
    vectors_df = embeddings(spark, rows)
    assert sorted(
        find_top_k_inner_products(vectors_df, vectors_df, k).collect()
    ) == reference_top_k(rows, rows, k)


def test_high_thresholds_prune_by_coordinate_and_low_thresholds_by_norm():
    def build_vector_table(matrix: np.ndarray) -> pa.Table:
        norms = np.linalg.norm(matrix, axis=1)
        return pa.table(
            {"vec_id": range(len(matrix)), "vector": list(matrix), "length": norms}
        )

    angles = np.arange(4_000) * 2.4
    norms = np.linspace(1_000, 100, 4_000)
    bucket = NormSortedBucket(
        build_vector_table(
            (norms * [np.cos(angles), np.sin(angles)]).T.astype(np.int64)
        ),
        2,
    )
    query_vectors = Vectors(build_vector_table(np.array([[80, 60], [80, 60]])), 2)
    candidates = {
        rows[0]: indices
        for rows, indices in bucket.candidates(
            query_vectors, np.array([99_000, 50_000])
        )
    }
    assert (
        len(bucket.ids[candidates[0]]) < 50
        and 2_200 < len(bucket.ids[candidates[1]]) < 2_250
    )

    equal_norm_bucket = NormSortedBucket(
        build_vector_table(
            (1e6 * np.array([np.cos(angles), np.sin(angles)])).T.astype(np.int64)
        ),
        2,
    )
    candidates = {
        rows[0]: indices
        for rows, indices in equal_norm_bucket.candidates(
            query_vectors, np.array([99e6, 50e6])
        )
    }
    assert (
        len(equal_norm_bucket.ids[candidates[0]]) < 200
        and len(equal_norm_bucket.ids[candidates[1]]) == 4_000
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(1, [1.0], None)])
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_top_k_inner_products(vectors_df, queries_df, 3).collect() == []


def test_best_matches_job_agrees_with_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.BEST_MATCHES, sample_dir)
    assert_same_rows(queries.best_matches(spark, sample_dir), expected)
