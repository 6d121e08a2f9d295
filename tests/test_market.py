"""Test market-wide approximations and similarity searches against brute-force results."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    DAY,
    TICK,
    build_scheduled_quotes,
    price,
    create_prices_df,
    read_price_history,
    collect_sorted_rows,
)
from tickmart.market import breadth
from tickmart.operators.components import find_component_roots
from tickmart.operators.neighbours import nearest_neighbours
from tickmart.operators.similarity import (
    find_candidate_pairs,
    assign_cells,
    find_similar_pairs,
    build_similarity_edges,
)
from tickmart.operators.vectors import Vectors
from tickmart.plans import market
from tickmart.session import TILE_VECTORS, configured


@pytest.fixture(scope="module")
def returns(sample_dir):
    """Daily returns, with a row for each date and a column for each coin."""
    history = read_price_history(sample_dir)
    closes = (
        history.groupby([history.extracted_at.dt.floor("D"), "coin"])
        .price.last()
        .unstack()
    )
    return closes.asfreq("D").pct_change(fill_method=None)


@pytest.fixture(scope="module")
def unit_vectors(returns):
    eligible = returns.loc[:, (returns.count() >= 30) & (returns.max() > returns.min())]
    centred = (eligible - eligible.mean()).fillna(0)
    return centred / np.linalg.norm(centred, axis=0)


def as_vectors(spark, matrix):
    entries = (
        pd.DataFrame(matrix)
        .stack()
        .rename_axis(["key", "axis"])
        .reset_index(name="value")
    )
    return Vectors.centred(
        spark.createDataFrame(entries), "key", "axis", "value", least=2
    )


def test_factor_loadings_match_full_svd(spark, sample_dir, returns, unit_vectors):
    expected = unit_vectors.T @ np.linalg.svd(unit_vectors).U[:, 0]
    actual = (
        market.market_factor_loadings(spark, sample_dir).toPandas().set_index("coin")
    )
    actual = actual.sort_index()
    np.testing.assert_allclose(
        actual.loading, expected * np.sign(expected.sum()), atol=1e-9
    )
    assert actual.days.to_dict() == returns[unit_vectors.columns].count().to_dict()


def test_approx_similar_coins_are_close_to_exact_neighbours(
    spark, sample_dir, unit_vectors, either_plan
):
    cosines = unit_vectors.T @ unit_vectors
    actual = collect_sorted_rows(market.similar_coins_approx(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (coin, n) for coin in cosines for n in range(1, 6)
    ]
    assert len(
        {(coin, neighbour) for coin, _, neighbour, _ in actual if neighbour != coin}
    ) == len(actual)
    similarity_gaps = []
    for coin, position, neighbour, similarity in actual:
        assert similarity == pytest.approx(cosines[coin][neighbour], abs=1e-9)
        similarity_gaps.append(
            np.sort(cosines[coin].drop(coin))[-position] - similarity
        )
    assert np.mean(np.array(similarity_gaps) <= 0.1) >= 0.95


@pytest.mark.parametrize("size", [1, 3, 40])
def test_nearest_neighbours_handles_duplicates_and_small_inputs(spark, size):
    actual = nearest_neighbours(
        as_vectors(spark, np.tile([1.0, 2.0, 4.0], (size, 1))), 5
    )
    assert actual.where("similarity > 0.999999").count() == size * min(5, size - 1)


@pytest.mark.parametrize(
    "tile_vectors", [15, 100], ids=["crowded cells", "whole cells"]
)
def test_similarity_search_finds_all_pairs_above_threshold(spark, tile_vectors):
    # Within-cluster similarities straddle the threshold, and one large cluster skews its cells.
    rng = np.random.default_rng(7)
    centroids = rng.standard_normal((200, 60))[
        np.r_[[0] * 100, rng.integers(200, size=400)]
    ]
    matrix = centroids + 0.22 * rng.standard_normal(centroids.shape)
    expected = np.argwhere(np.triu(np.corrcoef(matrix) >= 0.95, 1))
    with configured(spark, {TILE_VECTORS.key: tile_vectors}):
        actual = find_similar_pairs(as_vectors(spark, matrix), 0.95)
    assert collect_sorted_rows(actual, "id_a", "id_b") == [*map(tuple, expected)]


def test_signatures_limit_shuffle_size_and_candidate_pairs(spark):
    rng = np.random.default_rng(16)
    matrix = rng.standard_normal((400, 181))
    matrix[:50] = matrix[50:100] + 0.2 * matrix[:50]
    vectors = as_vectors(spark, matrix)
    assert 50 <= find_candidate_pairs(vectors, 0.95).count() <= 55
    [(shuffle_bytes,)] = collect_sorted_rows(
        assign_cells(vectors, 0.95, 48).selectExpr("sum(length(packed))")
    )
    assert shuffle_bytes < 3 * matrix.nbytes


def test_finds_pairs_across_cell_boundaries_with_single_block(spark, at_scale):
    matrix = np.random.default_rng(13).standard_normal((400, 6))
    expected = np.argwhere(np.triu(np.corrcoef(matrix) >= 0.9, 1))
    actual = find_similar_pairs(as_vectors(spark, matrix), 0.9)
    assert collect_sorted_rows(actual, "id_a", "id_b") == [*map(tuple, expected)]


@pytest.mark.parametrize("noise, most_links", [(0, 599), (0.01, 5 * 600)])
def test_near_duplicates_are_connected_with_linear_edge_count(spark, noise, most_links):
    duplicates = np.random.default_rng(12).normal([1.0, 2.0, 4.0], noise, (600, 3))
    edges = build_similarity_edges(as_vectors(spark, duplicates), 0.95)
    assert edges.count() <= most_links
    assert collect_sorted_rows(find_component_roots(edges)) == [
        (node, 0) for node in range(1, 600)
    ]


def test_connected_components_resolve_long_chains(spark):
    chains = np.split(np.random.default_rng(8).permutation(120), [100, 118])
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in pairwise(chain.tolist())
    ]
    roots = find_component_roots(spark.createDataFrame(edges, "node int, parent int"))
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert collect_sorted_rows(roots) == sorted(expected.items())


def test_approx_active_coin_counts_are_within_five_percent(spark, sample_dir):
    history = read_price_history(sample_dir)
    dates = history.extracted_at.dt.floor("D")
    actual = collect_sorted_rows(market.active_coins_approx(spark, sample_dir))
    assert [
        count for _, count, *_ in actual
    ] == dates.value_counts().sort_index().tolist()
    for day, _, *estimates in actual:
        window_end = pd.Timestamp(day, tz="UTC")
        for days, estimate in zip((1, 7, 30), estimates):
            exact_count = history.coin[
                dates.between(window_end - (days - 1) * DAY, window_end)
            ].nunique()
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_return_quantiles_are_within_rank_tolerance(spark, sample_dir, returns):
    weeks = returns.resample("W-MON", closed="left", label="left")
    weekly_returns = {
        week_start.date(): np.sort(week.stack()) for week_start, week in weeks
    }
    actual = collect_sorted_rows(market.return_tails_approx(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (week_start, len(week)) for week_start, week in weekly_returns.items()
    ]
    for week_start, count, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.05, 0.95, 0.99), estimates):
            ranks = 1 + np.flatnonzero(
                np.isclose(weekly_returns[week_start], estimate, rtol=0, atol=1e-12)
            )
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_top_movers_rank_by_exact_return_then_name(spark):
    high_price = price(400_000_000_000)
    nearly_doubled = {
        "b": (high_price, 2 * high_price - TICK),
        "e": (high_price, 2 * high_price + TICK),
    }
    moves = {"d": (0.1, 0.2), "c": (3, 6), **nearly_doubled}
    quotes = [
        quote
        for coin, pair in moves.items()
        for quote in build_scheduled_quotes(coin, pair, step=DAY)
    ]
    actual = breadth.daily_top_movers(create_prices_df(spark, quotes), count=3)
    assert collect_sorted_rows(actual, "position", "coin") == [
        (1, "e"),
        (2, "c"),
        (3, "d"),
    ]


def test_top_movers_break_large_ties_by_name(spark):
    coins = [f"copy {i:03}" for i in range(300)]
    quotes = [
        quote
        for base_price, coin in enumerate(reversed(coins), 1)
        for quote in build_scheduled_quotes(
            coin, [3 * base_price, base_price], step=DAY
        )
    ]
    actual = breadth.daily_top_movers(create_prices_df(spark, quotes))
    assert collect_sorted_rows(actual, "position", "coin") == list(
        enumerate(coins[:10], 1)
    )
