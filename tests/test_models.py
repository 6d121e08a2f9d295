"""Test models against NumPy, on held-out rows, or on series with known ground truth."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    RUN_INTERVAL,
    START,
    assert_same_rows,
    build_scheduled_quotes,
    create_prices_df,
    collect_sorted_rows,
)
from tickmart.models import anomalies, big_moves, forecast, segments, volatility
from tickmart.models.scoring import evaluate_scores
from tickmart.operators.clustering import refine_centroids


def to_sorted_pandas(df):
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(["coin", "extracted_at"], ignore_index=True)
    )


def roc_area(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels, bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_models_handle_empty_or_constant_training_data(spark):
    constant_prices = create_prices_df(spark, build_scheduled_quotes("a", [1] * 8))
    for start, expected in [(START, None), (START + 2 * DAY, 0.0)]:
        predictions = forecast.forecast_returns(constant_prices, start).rows
        assert set(collect_sorted_rows(predictions, "predicted")) == {(expected,)}
    for start, expected in [(START, 0.5), (START + 2 * DAY, 0.0)]:
        predictions = big_moves.forecast_big_moves(constant_prices, start).rows
        assert set(collect_sorted_rows(predictions, "probability")) == {(expected,)}


def test_evaluate_scores_counts_ties_as_half(spark):
    scored_rows = [(0.0, False), (0.5, False), (0.5, True), (1.0, True), (0.9, None)]
    df = spark.createDataFrame(scored_rows, "p double, label boolean")
    metrics = evaluate_scores(df, "label", own=F.col("p"), constant=F.lit(0.5))
    assert (metrics["own"].squared_error, metrics["own"].roc_area) == (0.125, 0.875)
    assert (metrics["constant"].squared_error, metrics["constant"].roc_area) == (
        0.25,
        0.5,
    )


def test_few_distinct_behaviours_get_a_segment_each(spark):
    quotes = (
        build_scheduled_quotes("a", [1] * 30)
        + build_scheduled_quotes("b", [2] * 31)
        + build_scheduled_quotes("c", [1, 2] * 15)
    )
    actual = segments.segment_by_behaviour(
        create_prices_df(spark, quotes + build_scheduled_quotes("short", [1] * 29))
    )
    assert collect_sorted_rows(actual, "coin", "segment") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_empty_cluster_is_reinitialised(spark):
    points = spark.createDataFrame(
        [(x, 1) for x in (0.0, 1.0, 10.0, 11.0, 30.0)], ["x", "count"]
    )
    assert refine_centroids(points, ["x"], [(0.0,), (12.0,), (900.0,)], 3) == [
        (0.5,),
        (17.0,),
        (30.0,),
    ]


def simulate_garch_series(count, seed):
    """Return simulated GARCH(1,1) prices (alpha 0.11, beta 0.87) and the next-step volatility."""
    variance, log_returns = 4e-4, []
    for shock in np.random.default_rng(seed).standard_normal(count):
        log_returns.append(shock * variance**0.5)
        variance = 4e-4 * 0.02 + 0.11 * log_returns[-1] ** 2 + 0.87 * variance
    return 1000 * np.exp(np.cumsum(log_returns)), variance**0.5


def test_garch_fit_beats_grid_search_and_approaches_reference_optimum(spark, at_scale):
    values = simulate_garch_series(400, seed=15)[0].round(8)
    squared_returns = np.diff(np.log(values)) ** 2

    def evaluate_garch(alpha, beta):
        variances = [squared_returns.mean()]
        omega = squared_returns.mean() * (1 - alpha - beta)
        for squared_return in squared_returns:
            variances.append(omega + alpha * squared_return + beta * variances[-1])
        log_likelihood = (
            -np.sum(np.log(variances[:-1]) + squared_returns / variances[:-1]) / 2
        )
        return log_likelihood, alpha, beta, variances[-1] ** 0.5

    def max_log_likelihood(blends, decays):
        return max(
            evaluate_garch(blend * (1 - decay), decay)[0]
            for blend, decay in product(blends, decays)
        )

    actual = volatility.forecast_volatility(
        create_prices_df(spark, build_scheduled_quotes("a", values))
    )
    [(gain, alpha, beta, forecast)] = collect_sorted_rows(
        actual, "likelihood_gain", "alpha", "beta", "forecast_1"
    )
    log_likelihood, _, _, expected = evaluate_garch(alpha, beta)
    assert (gain, forecast) == pytest.approx(
        (log_likelihood - evaluate_garch(0, 0)[0], expected)
    )
    assert log_likelihood > max_log_likelihood(volatility.BLENDS, volatility.DECAYS)
    assert log_likelihood > max_log_likelihood(*[np.linspace(0.3, 0.99, 40)] * 2) - 0.1


def test_garch_fits_short_history_with_volatility_clustering(spark):
    log_returns = [0.001, -0.001] * 8 + [0.2, -0.2] * 3
    prices = create_prices_df(
        spark, build_scheduled_quotes("a", 100 * np.exp(np.cumsum(log_returns)))
    )
    assert collect_sorted_rows(
        volatility.forecast_volatility(prices), "returns", "model"
    ) == [(21, "garch")]


def test_garch_beats_constant_volatility_on_held_out_rows(spark):
    series = {
        f"coin {seed}": simulate_garch_series(420, seed)[0].round(8)
        for seed in range(80)
    }
    series["pegged"] = np.ones(440)
    prices = create_prices_df(
        spark,
        [
            q
            for coin, values in series.items()
            for q in build_scheduled_quotes(coin, values)
        ],
    )
    actual = (
        volatility.backtest(prices, START + 400 * RUN_INTERVAL)
        .toPandas()
        .set_index(["coin", "horizon"])
    )

    realised = {
        (coin, horizon): np.mean(np.diff(np.log(values))[399 : 399 + horizon] ** 2)
        ** 0.5
        for (coin, values), horizon in product(series.items(), (7, 30))
        if len(values) >= 400 + horizon
    }
    assert actual.realised.to_dict() == pytest.approx(realised)
    assert actual.loss["pegged"].isna().all()
    assert 0 < actual.loss.mean() < actual.constant_loss.mean()


def test_garch_recovers_known_parameters_despite_price_outlier(spark, request):
    garch_prices, next_volatility = simulate_garch_series(3000, seed=9)
    spiked = np.where(
        np.arange(len(garch_prices)) == 2990, 50 * garch_prices, garch_prices
    )
    steady = 1000 * np.exp(np.cumsum(np.random.default_rng(10).normal(0, 0.01, 500)))
    series = {
        "spells": spiked,
        "steady": steady,
        "pegged": [1] * 40,
        "new": [1, 1.5],
        "lone": [1],
    }
    prices = create_prices_df(
        spark,
        [
            q
            for coin, values in series.items()
            for q in build_scheduled_quotes(coin, values)
        ],
    )

    baseline = volatility.forecast_volatility(prices).toArrow()
    actual = baseline.to_pandas().set_index("coin")
    assert actual.model.to_dict() == dict.fromkeys(
        ["steady", "pegged", "new"], "constant"
    ) | {"spells": "garch"}
    garch_fit = actual.loc["spells"]
    assert (garch_fit.alpha, garch_fit.beta) == pytest.approx((0.11, 0.87), abs=0.045)
    assert garch_fit.forecast_1 == pytest.approx(next_volatility, rel=0.15)
    term_structure = garch_fit[
        ["forecast_1", "forecast_7", "forecast_30", "long_run_volatility"]
    ]
    assert (
        term_structure.is_monotonic_increasing or term_structure.is_monotonic_decreasing
    )
    assert actual.forecast_30[["steady", "pegged"]].tolist() == pytest.approx(
        [0.01, 0], rel=0.1
    )

    request.getfixturevalue("at_scale")
    assert_same_rows(volatility.forecast_volatility(prices), baseline)


def test_flags_injected_feed_errors_but_not_real_moves(spark, request):
    rng = np.random.default_rng(11)
    market_returns = rng.normal(0, 0.02, 200)
    market_returns[[60, 61]] = -0.3, 0.3
    series = {
        f"coin {i}": 50 * np.exp(np.cumsum(market_returns + rng.normal(0, 0.01, 200)))
        for i in range(8)
    }
    series["pegged"] = np.ones(200)
    series["coin 0"][100:] *= 3
    # Inject feed errors. The market crash and the level shift above are real price moves.
    errors = {
        ("coin 1", 30): 10,
        ("coin 2", 120): 0.8,
        ("coin 3", 199): 3,
        ("pegged", 50): 1.03,
    }
    for (coin, index), factor in errors.items():
        series[coin][index] *= factor
    series["coin 4"][150:170] = series["coin 4"][150]
    prices = create_prices_df(
        spark,
        [
            q
            for coin, values in series.items()
            for q in build_scheduled_quotes(coin, values)
        ],
    )

    baseline = anomalies.score_anomalies(prices).toArrow()
    actual = baseline.to_pandas()
    actual = actual.set_index(
        ["coin", (actual.extracted_at - START) // RUN_INTERVAL]
    ).sort_index()
    assert len(actual) == 9 * 200 and np.isfinite(actual.anomaly_score).all()
    assert set(actual.index[actual.suspected == "spike"]) == set(errors)
    frozen = set(actual.index[actual.suspected == "frozen"])
    assert {("coin 4", n) for n in range(156, 170)} <= frozen
    assert frozen <= {("coin 4", n) for n in range(151, 170)}
    assert actual.expected_price["coin 1", 30] == pytest.approx(
        series["coin 1"][30] / 10, rel=0.03
    )

    request.getfixturevalue("at_scale")
    assert_same_rows(anomalies.score_anomalies(prices), baseline)


def test_flags_frozen_feed_even_when_prices_often_repeat(spark, either_plan):
    rng = np.random.default_rng(17)
    log_returns = rng.normal(0, 0.01, 300) * (rng.random(300) > 0.3)
    series = {
        "sticky": 50 * np.exp(np.cumsum([*log_returns, 0.01, *[0] * 500])),
        "pegged": [1] * 800,
        "pegged with a slip": [1] * 5 + [1.001] + [1] * 800,
    }
    prices = create_prices_df(
        spark,
        [
            q
            for coin, values in series.items()
            for q in build_scheduled_quotes(coin, values)
        ],
    )
    frozen = anomalies.score_anomalies(prices).where("suspected = 'frozen'")
    actual = {
        (coin, (time - START) // RUN_INTERVAL)
        for coin, time in collect_sorted_rows(frozen, "coin", "extracted_at")
    }
    assert {("sticky", n) for n in range(330, 801)} <= actual
    assert actual <= {("sticky", n) for n in range(301, 801)}


def test_garch_likelihoods_are_pre_aggregated_per_slice(spark, capsys, either_plan):
    values = simulate_garch_series(400, seed=9)[0].round(8)
    fitted = volatility.forecast_volatility(
        create_prices_df(spark, build_scheduled_quotes("spells", values))
    )
    fitted.explain()
    assert " ln(" not in capsys.readouterr().out

    [model] = fitted.collect()
    squared_returns = np.diff(np.log(values)) ** 2
    variance_ratio, gain = 1.0, 0.0
    for shock in squared_returns / squared_returns.mean():
        gain += (shock - shock / variance_ratio - np.log(variance_ratio)) / 2
        variance_ratio = (
            1 + model.alpha * (shock - 1) + model.beta * (variance_ratio - 1)
        )
    assert model.model == "garch" and model.likelihood_gain == pytest.approx(gain)
    assert model.forecast_1 == pytest.approx(
        (squared_returns.mean() * variance_ratio) ** 0.5
    )
