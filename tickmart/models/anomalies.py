"""Anomaly scoring to detect price feed errors.

Market returns are estimated across all coins. Each coin's history provides its market beta,
idiosyncratic volatility and price repeat rate. Two error types are scored against this baseline,
both in standard deviations:

* a *spike* deviates from both neighbouring rows in the same direction. Level shifts stay close
  to one neighbour and market-wide moves are adjusted for, so neither is flagged.
* a *frozen* price has repeated more often than expected by chance for that coin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickmart.functions.clock import (
    RUN_INTERVAL,
    explode_range,
    is_on_schedule,
    run_at_or_after,
)
from tickmart.functions.prices import TICKS_PER_DOLLAR
from tickmart.layers.silver import to_positive_price_series
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import running_max
from tickmart.sources.workspace import materialize

# Larger absolute log returns are excluded as outliers when estimating beta.
_ORDINARY_MOVE = 0.4
# Shrinkage weight of the market-wide prior, as an equivalent number of observations.
_PEER_WEIGHT = 5
# 90th percentile of the absolute value of a standard normal variable.
_P90_ABS_Z_SCORE = 1.645
# Noise floor in log units: even simultaneous quotes differ by this much.
_QUOTE_NOISE = 1e-3


def score_anomalies(
    prices: DataFrame, threshold: float = 6.0, min_peers: int = 3
) -> DataFrame:
    """Return each observation with its ``expected_price``, scores and any ``suspected`` error.

    ``anomaly_score`` is the greater of ``spike_score`` and ``frozen_score``. If it reaches
    ``threshold``, ``suspected`` holds the error type. Spike detection needs three rows per coin.

    The market return is set to 0 for runs where fewer than ``min_peers`` coins have a return.
    With fewer than three, one bad price could determine the median and go undetected.
    """
    series = to_positive_price_series(prices).transform(
        lambda rows: _with_market_level(rows, min_peers)
    )
    streak_series = (
        series.with_neighbours(_add_neighbour_distances, before=2, after=2)
        .settled()
        .numbered("place")
        .with_running(
            last_change=running_max(F.when(~F.col("repeats"), F.col("place")))
        )
        .with_columns(streak=F.col("place") - F.col("last_change"))
    )
    rows = materialize(
        streak_series.to_frame().drop("market", "repeats", "place", "last_change")
    )

    first_z = F.col("first_deviation")
    second_z = F.col("second_deviation")
    scores = {
        "spike_score": F.when(
            first_z * second_z > 0, F.least(F.abs(first_z), F.abs(second_z))
        ),
        "frozen_score": F.sqrt(2 * _streak_surprisal()),
    }
    error_type = F.expr("if(spike_score >= frozen_score, 'spike', 'frozen')")
    # Weight by inverse time gap, since the closer neighbour is the better predictor.
    weighted_residual = F.try_divide(
        _market_residual("first") * F.col("second.runs")
        + _market_residual("second") * F.col("first.runs"),
        F.expr("first.runs + second.runs"),
    )
    return (
        _build_coin_profiles(rows)
        .attach(rows)
        .withColumns(
            {f"{name}_deviation": _deviation(name) for name in ("first", "second")}
        )
        .withColumns({name: F.zeroifnull(score) for name, score in scores.items()})
        .withColumn("anomaly_score", F.greatest(*scores))
        .select(
            "coin",
            "extracted_at",
            "price_usd",
            (F.col("price_usd") / F.exp(F.zeroifnull(weighted_residual))).alias(
                "expected_price"
            ),
            *scores,
            "anomaly_score",
            F.when(F.col("anomaly_score") >= threshold, error_type).alias("suspected"),
        )
    )


def _with_market_level(prices: DataFrame, min_peers: int) -> DataFrame:
    """Add ``market``, the cumulative sum of each run's median log return across coins.

    Each coin has at most one scheduled row per run, so the number of runs bounds both the window
    partitions and the broadcast table. The level is interpolated between runs.
    """
    prices = prices.withColumn("run", run_at_or_after("extracted_at"))
    coin_window = Window.partitionBy("coin").orderBy("run")
    global_window = Window.orderBy("run")
    is_consecutive = F.lag("run").over(coin_window) == F.col("run") - 1
    market_returns = (
        prices.where(is_on_schedule("extracted_at"))
        .select("coin", "run", F.log("price_usd").alias("level"))
        .withColumn(
            "move",
            F.when(is_consecutive, F.col("level") - F.lag("level").over(coin_window)),
        )
        .groupBy("run")
        .agg(
            F.percentile_approx("move", 0.5, 1000).alias("move"),
            F.count("move").alias("peers"),
        )
        .where(F.col("peers") >= min_peers)
    )
    levels = (
        prices.agg(F.min("run").alias("first"), F.max("run").alias("last"))
        .select(explode_range(F.col("first"), F.col("last")).alias("run"))
        .join(market_returns, "run", "left")
        .fillna(0.0)
        .withColumn("level", F.sum("move").over(global_window))
    )
    remaining_fraction = F.col("run") - F.unix_micros("extracted_at") / RUN_INTERVAL
    market_level = F.col("level") - F.col("move") * remaining_fraction
    joined_df = prices.join(F.broadcast(materialize(levels)), "run")
    return joined_df.withColumn("market", market_level).drop(*levels.columns)


def _add_neighbour_distances(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add differences from the ``first`` and ``second`` neighbours, and a ``repeats`` flag.

    The neighbours are the previous and next rows. At either end of a series, the missing one
    falls back to the second-nearest row on the other side.
    """
    temp_cols = {
        "level": F.log("price_usd"),
        "runs": F.unix_micros("extracted_at") / RUN_INTERVAL,
    }

    def build_distance(offset: int, fallback_offset: int) -> Column:
        def diff(name: str) -> Column:
            neighbour_value = F.coalesce(
                *(F.lead(name, n).over(window) for n in (offset, fallback_offset))
            )
            return F.col(name) - neighbour_value

        return F.struct(
            diff("level").alias("move"),
            diff("market").alias("market_move"),
            F.abs(diff("runs")).alias("runs"),
        )

    neighbour_cols = {
        "first": build_distance(-1, 2),
        "second": build_distance(1, -2),
        "repeats": F.col("price_usd").eqNullSafe(F.lag("price_usd").over(window)),
    }
    return rows.withColumns(temp_cols).withColumns(neighbour_cols).drop(*temp_cols)


def _build_coin_profiles(rows: DataFrame) -> LookupTable:
    """Estimate each coin's ``beta``, per-run volatility ``scale``, ``repeats`` and ``changes``.

    The estimates are robust to feed errors: the scale uses a quantile, and the repeat count
    excludes the longest streak. Short histories are shrunk towards the market-wide prior.
    """
    inlier_filter = f"FILTER (WHERE abs(move) < {_ORDINARY_MOVE} AND streak < 2)"
    coin_stats = LookupTable(
        rows.select("coin", "streak", "first.*")
        .groupBy("coin")
        .agg(
            F.expr(f"count(move) / (count(move) + {_PEER_WEIGHT}) AS trust"),
            F.expr(f"sum(move * market_move) {inlier_filter} AS shared"),
            F.expr(f"sum(market_move * market_move) {inlier_filter} AS market_squares"),
            F.expr(f"sum(move * move) {inlier_filter} AS own_squares"),
            F.expr(
                "percentile_approx(try_divide(abs(move), sqrt(runs)), 0.9, 200) AS decile"
            ),
            F.expr("count_if(streak > 0) - max(streak) + 1 AS repeats"),
            F.expr("count_if(streak = 0) AS changes"),
        ),
        ["coin"],
        decile=F.zeroifnull(F.percentile_approx("decile", 0.5)),
    )
    r_squared = "zeroifnull(try_divide(shared * shared, market_squares * own_squares))"
    shrunk_p90 = (
        f"pow(greatest(decile, {_QUOTE_NOISE}), trust)"
        f" * pow({max(coin_stats.measured['decile'], _QUOTE_NOISE)}D, 1 - trust)"
    )
    profiles = coin_stats.table.selectExpr(
        "coin",
        "trust * zeroifnull(try_divide(shared, market_squares)) + (1 - trust) AS beta",
        "sqrt(1 - trust) / 2 AS beta_error",
        f"{shrunk_p90} / {_P90_ABS_Z_SCORE} * sqrt(1 - trust * {r_squared}) AS scale",
        "repeats",
        "changes",
    )
    return LookupTable(profiles, ["coin"])


def _streak_surprisal() -> Column:
    """Return the negative log probability of ``streak`` consecutive price repeats.

    The repeat rate is modelled as a beta distribution from the coin's counts, so a pegged coin
    that rarely changes is not flagged, however long its streak.
    """

    def log_gamma(x: str) -> str:
        # Stirling's series, without the constant that cancels below.
        return f"(({x} - 0.5D) * ln({x}) - ({x}) + 1 / (12D * ({x})))"

    def log_rising_factorial(x: str) -> str:
        return f"({log_gamma(f'{x} + streak')} - {log_gamma(x)})"

    return F.expr(
        f"greatest({log_rising_factorial('repeats + changes')} - {log_rising_factorial('repeats')}, 0)"
    )


def _market_residual(neighbour: str) -> Column:
    """Return the log price difference from a neighbour, net of the beta-adjusted market move."""
    return F.expr(f"{neighbour}.move - beta * {neighbour}.market_move")


def _deviation(neighbour: str) -> Column:
    """Return the residual's z-score, given volatility, beta error, tick size and quote noise."""
    lower_price = f"double(price_usd) * least(exp(-{neighbour}.move), 1)"
    error_terms = [
        f"scale * sqrt({neighbour}.runs)",
        f"beta_error * {neighbour}.market_move",
        f"ln(1 + 1 / ({lower_price} * {TICKS_PER_DOLLAR})) / 2",
        f"{_QUOTE_NOISE}D",
    ]
    return _market_residual(neighbour) / F.sqrt(
        F.expr(" + ".join(f"pow({e}, 2)" for e in error_terms))
    )
