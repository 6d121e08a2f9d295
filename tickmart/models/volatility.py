"""Per-coin GARCH(1,1) models (Bollerslev, 1986) and volatility forecasts.

With the long-run variance fixed at the coin's mean squared return (variance targeting), the
conditional variance is a blend of that level and an exponential moving average (EMA) of squared
returns. One pass therefore computes the log-likelihoods of a whole parameter grid as sums, which
are distributed across tasks even for a hot key. A second pass refines the grid around each coin's
best point. This avoids collecting a coin's history into a single optimiser.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickmart.layers.analytics import WINDOWS
from tickmart.layers.silver import to_positive_price_series
from tickmart.operators.batches import Columns, GroupedBatch, result_schema
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import Series
from tickmart.operators.smoothing import map_exponential_averages
from tickmart.operators.top import first_rows
from tickmart.schemas import REAL
from tickmart.sources.workspace import materialize

# Coarse grid: the EMA decay (the model's beta) and the EMA's weight in the blend.
DECAYS = (0.5, 0.65, 0.75, 0.82, 0.87, 0.91, 0.94, 0.97)
BLENDS = (0.2, 0.4, 0.6, 0.75, 0.87, 0.96)
# Fine grid: multipliers applied to the odds of the best decay and the best blend weight.
_DECAY_MULTIPLIERS = (0.72, 0.85, 1.0, 1.18, 1.4)
_BLEND_MULTIPLIERS = (0.5, 0.71, 1.0, 1.4, 2.0)

# A price that at least doubles or halves and immediately reverts is a feed error, not volatility.
_SPIKE_THRESHOLD = math.log(2)
# Log-likelihood gain needed to justify two extra parameters (Akaike information criterion).
_MIN_GAIN = 2


def forecast_volatility(prices: DataFrame) -> DataFrame:
    """Return the fitted model and volatility forecasts for each coin with at least one return.

    Volatility is the standard deviation of log returns between consecutive observations.
    ``forecast_7`` and ``forecast_30`` are the expected averages over the next 7 and 30 of them.
    Every coin is fitted. Those without clear volatility clustering fall back to the 'constant'
    model. ``likelihood_gain`` is the log-likelihood improvement over that model.
    """
    squared_returns = _squared_returns(prices).transform(materialize)
    coin_stats = LookupTable(
        squared_returns.rows.groupBy("coin").agg(
            F.count("*").alias("returns"),
            F.max("extracted_at").alias("fitted_until"),
            F.avg("square").alias("variance"),
        ),
        ["coin"],
    )
    shocks = (
        squared_returns.transform(coin_stats.attach)
        .where("variance > 0")
        .with_columns(shock=F.expr("square / variance"))
        .transform(lambda rows: rows.drop("square", *coin_stats.table.columns[1:]))
    )
    garch_models = _fit_best_models(shocks).where(F.col("likelihood_gain") > _MIN_GAIN)
    constant_model = {
        "likelihood_gain": 0.0,
        "alpha": 0.0,
        "beta": 0.0,
        "next_level": 1.0,
    }
    return (
        coin_stats.table.join(garch_models, "coin", "left")
        .fillna(constant_model)
        .select(
            "coin",
            "fitted_until",
            "returns",
            F.expr("if(alpha > 0, 'garch', 'constant') AS model"),
            F.expr("variance * (1 - alpha - beta) AS omega"),
            "alpha",
            "beta",
            "likelihood_gain",
            F.sqrt("variance").alias("long_run_volatility"),
            *(
                _forecast(horizon).alias(f"forecast_{horizon}")
                for horizon in (1, *WINDOWS)
            ),
        )
    )


def backtest(prices: DataFrame, holdout_start: datetime) -> DataFrame:
    """Compare forecasts fitted on rows before ``holdout_start`` with realised volatility.

    Returns one row per coin and ``horizon`` (7 or 30) with at least that many holdout returns.
    ``loss`` is the QLIKE loss (Patton, 2011), which is 0 for a perfect forecast. ``constant_loss``
    is the loss of the long-run volatility. A loss is null if either volatility is 0.

    As in the fit, ``realised`` excludes the returns into and out of an isolated price spike.
    """
    forecasts = forecast_volatility(prices.where(F.col("extracted_at") < holdout_start))
    holdout_df = (
        _squared_returns(prices)
        .to_frame()
        .where(F.col("extracted_at") >= holdout_start)
    )
    realised_df = (
        first_rows(holdout_df, ["coin"], max(WINDOWS), F.asc("extracted_at"))
        .groupBy("coin")
        .agg(
            F.sort_array(F.collect_list(F.struct("extracted_at", "square"))).alias(
                "steps"
            )
        )
    )
    horizons = [
        F.expr(f"struct({n} AS horizon, forecast_{n} AS forecast)") for n in WINDOWS
    ]
    sum_of_squares = F.expr(
        "reduce(slice(steps.square, 1, horizon), 0D, (sum, square) -> sum + square)"
    )
    return (
        forecasts.join(realised_df, "coin")
        .select("*", F.inline(F.array(*horizons)))
        .where("size(steps) >= horizon")
        .withColumn("realised", F.sqrt(sum_of_squares / F.col("horizon")))
        .select(
            "coin",
            "horizon",
            "model",
            "forecast",
            "realised",
            _qlike_loss("forecast").alias("loss"),
            _qlike_loss("long_run_volatility").alias("constant_loss"),
        )
    )


def _qlike_loss(forecast_col: str) -> Column:
    ratio = F.try_divide("realised", forecast_col) ** 2
    return ratio - F.log(ratio) - 1


def _squared_returns(prices: DataFrame) -> Series:
    series = to_positive_price_series(prices)
    returns = series.with_neighbours(_add_squared_return, before=2, after=1)
    return returns.where("square IS NOT NULL")


def _add_squared_return(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``square``, the squared log return. Null on a first row and into or out of a spike."""
    log_prices = {
        offset: F.lead("level", offset).over(window) for offset in (-2, -1, 1)
    }
    log_return = F.col("level") - log_prices[-1]
    adjacent_returns = [log_prices[-1] - log_prices[-2], log_prices[1] - F.col("level")]
    reversal = F.greatest(
        *(-F.signum(log_return) * other for other in adjacent_returns)
    )
    is_spike = (F.abs(log_return) >= _SPIKE_THRESHOLD) & (reversal >= _SPIKE_THRESHOLD)
    squared_return = F.when(is_spike, None).otherwise(log_return * log_return)
    squared_df = rows.withColumn("level", F.log("price_usd")).withColumn(
        "square", squared_return
    )
    return squared_df.drop("price_usd", "level")


def _fit_best_models(shocks: Series) -> DataFrame:
    """Maximise each coin's likelihood over a shared coarse grid, then a per-coin fine grid."""

    def refine_axis(name: str, multipliers: Sequence[float]) -> dict[str, Column]:
        return {
            f"{name}_{index}": F.expr(
                f"{factor}D * {name} / ({factor}D * {name} + 1 - {name})"
            )
            for index, factor in enumerate(multipliers)
        }

    shocks = shocks.sliced()
    coarse_fit = _grid_search(shocks, DECAYS, BLENDS)
    centres = LookupTable(
        coarse_fit.selectExpr("coin", "beta", "alpha / (1 - beta) AS blend"), ["coin"]
    )
    decays = refine_axis("beta", _DECAY_MULTIPLIERS)
    blends = refine_axis("blend", _BLEND_MULTIPLIERS)
    shocks_with_grid = shocks.transform(centres.attach).with_columns(**decays, **blends)
    return _grid_search(shocks_with_grid, list(decays), list(blends))


def _grid_search(
    shocks: Series, decays: Sequence[float | str], blends: Sequence[float | str]
) -> DataFrame:
    """Return each coin's best model from a grid of literal values or column names.

    Variances are relative to the long-run variance. Each task computes a slice's EMAs and partial
    log-likelihood sums, which Spark then aggregates per coin.
    """
    ema_decays = {f"average_{index}": decay for index, decay in enumerate(decays)}
    grid = {
        f"gain_{index}": point
        for index, point in enumerate(product(ema_decays, blends))
    }
    group_cols = [
        "coin",
        *(param for param in (*decays, *blends) if isinstance(param, str)),
    ]
    passthrough_cols = [*group_cols, "extracted_at"]

    def aggregate_slices(slices: GroupedBatch, emas: Columns) -> Columns:
        shock = slices["shock"]
        last_indices = slices.lasts
        params = {
            param: slices[param] if param in group_cols else param
            for param in (*decays, *blends)
        }
        # Recover each EMA's value before the current row's shock was applied.
        previous_emas = {
            name: (emas[name] - (1 - params[decay]) * shock) / params[decay]
            for name, decay in ema_decays.items()
        }
        result = slices.take(passthrough_cols, last_indices) | {
            name: emas[name][last_indices] for name in ema_decays
        }
        for gain_col, (ema_col, blend) in grid.items():
            variance = 1 - params[blend] + params[blend] * previous_emas[ema_col]
            result[gain_col] = np.add.reduceat(
                shock - shock / variance - np.log(variance), slices.starts
            )
        return result

    def build_model_struct(gain_col: str, ema_col: str, blend: float | str) -> Column:
        decay, blend = (
            F.col(param) if param in group_cols else F.lit(param)
            for param in (ema_decays[ema_col], blend)
        )
        return F.struct(
            (F.col(gain_col) / 2).alias("likelihood_gain"),
            (blend * (1 - decay)).alias("alpha"),
            decay.alias("beta"),
            (1 + blend * (F.col(ema_col) - 1)).alias("next_level"),
        )

    schema = result_schema(
        shocks.rows, passthrough_cols, **dict.fromkeys([*ema_decays, *grid], REAL)
    )
    models = F.array(
        *(build_model_struct(gain_col, *point) for gain_col, point in grid.items())
    )
    return (
        map_exponential_averages(
            shocks, "shock", ema_decays, aggregate_slices, schema, start=1.0
        )
        .groupBy(*group_cols)
        .agg(
            *(F.sum(gain_col).alias(gain_col) for gain_col in grid),
            *(
                F.max_by(ema_col, "extracted_at").alias(ema_col)
                for ema_col in ema_decays
            ),
        )
        .select("coin", F.inline(F.array(F.array_max(models))))
    )


def _forecast(count: int) -> Column:
    """Forecast volatility over ``count`` steps, mean-reverting with persistence ``alpha + beta``."""
    mean_decay = f"(1 - pow(alpha + beta, {count})) / (1 - alpha - beta) / {count}"
    return F.expr(f"sqrt(variance * (1 + (next_level - 1) * {mean_decay}))")
