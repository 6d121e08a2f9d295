"""Logistic regression over all coins for the probability that the next price move is big.

Volatility clusters in time, so the size of recent moves helps predict the size of the next one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickmart.functions.clock import RUN_INTERVAL, micros_between
from tickmart.functions.prices import to_double
from tickmart.layers.analytics import LONG_WINDOW, SHORT_WINDOW
from tickmart.layers.silver import to_positive_price_series
from tickmart.models.scoring import ScoreMetrics, evaluate_scores
from tickmart.operators.frames import moving_count, moving_sum, with_moving_statistics
from tickmart.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# All features except "jumped" are log-transformed, with a small offset to bound their range.
FEATURES = [
    "spread",
    "long_move",
    "short_move",
    "last_move",
    "big_share",
    "jumped",
    "pause",
]

# Clip moves at this value so that one bad price cannot dominate an average.
_MOVE_CAP = 0.2
# An absolute log return this large is usually a bad price that reverts on the next row.
_JUMP_THRESHOLD = 0.7


@dataclass(frozen=True)
class BigMoveForecast:
    """Holdout rows with ``probability`` and ``big_move``, and their evaluation metrics.

    ``quality`` covers the 'model' and two baselines: the constant 'training_rate', and
    'recent_spread', the coefficient of variation of the latest 30 prices.
    """

    rows: DataFrame
    quality: dict[str, ScoreMetrics]


def forecast_big_moves(
    prices: DataFrame,
    holdout_start: datetime,
    move_threshold: Decimal = Decimal("0.05"),
    max_training_rows: int = 20_000_000,
) -> BigMoveForecast:
    """Train on rows whose label is known before ``holdout_start`` and score the holdout rows.

    A big move exceeds ``move_threshold`` as a fraction of the price. Features have no look-ahead.
    Fitting is iterative, so labelled rows are sampled by key hash down to about
    ``max_training_rows``. The training rate is computed before sampling.
    """
    series = to_positive_price_series(prices).with_neighbours(
        lambda df, window: _add_features(df, window, move_threshold),
        before=LONG_WINDOW,
        after=1,
    )
    is_training = F.col("next_time") < holdout_start
    key_cols = ["coin", "extracted_at"]
    features_df, counts = materialize_with_metrics(
        series.to_frame().select(*key_cols, "next_time", *FEATURES, "big_move"),
        labelled=F.count_if(is_training),
        big=F.count_if(is_training & F.col("big_move")),
    )
    probability = base_rate = F.lit(
        counts["big"] / counts["labelled"] if counts["labelled"] else 0.5
    )
    if 0 < counts["big"] < counts["labelled"]:
        is_sampled = (
            F.pmod(F.xxhash64(*key_cols), F.lit(counts["labelled"])) < max_training_rows
        )
        probability = _fit(features_df.where(is_training & is_sampled))

    holdout_df = features_df.where(F.col("extracted_at") >= holdout_start)
    scored_df = holdout_df.withColumn("probability", probability)
    metrics = evaluate_scores(
        scored_df,
        "big_move",
        model=F.col("probability"),
        training_rate=base_rate,
        recent_spread=F.exp("spread"),
    )
    log.info("big moves: held-out quality %s", metrics)
    predictions = scored_df.select("coin", "extracted_at", "probability", "big_move")
    return BigMoveForecast(predictions, metrics)


def _add_features(
    df: DataFrame, window: WindowSpec, move_threshold: Decimal
) -> DataFrame:
    """Add ``FEATURES``, the ``big_move`` label and ``next_time``, when the label becomes known."""
    price = F.col("price_usd")
    neighbour_cols = {
        "previous": F.lag("real").over(window),
        "previous_time": F.lag("extracted_at").over(window),
        "next_price": F.lead(price).over(window),
        "next_time": F.lead("extracted_at").over(window),
    }
    df = df.withColumn("real", to_double("price_usd")).withColumns(neighbour_cols)
    df = with_moving_statistics(
        df,
        window,
        "real",
        level=("mean", LONG_WINDOW),
        volatility=("stddev", LONG_WINDOW),
    )

    # For a coin's first row, impute a move of half the threshold and a gap of one run interval.
    move = F.coalesce(
        F.expr("abs(ln(real / previous))"), F.lit(float(move_threshold) / 2)
    )
    elapsed_runs = micros_between("previous_time", "extracted_at") / RUN_INTERVAL
    clipped_move = F.least("move", F.lit(_MOVE_CAP))
    was_big_move = (F.col("move") > float(move_threshold)).cast("int")

    def moving_mean(value: Column, length: int) -> Column:
        return moving_sum(value, window, length) / moving_count(window, length)

    return df.withColumn("move", move).withColumns(
        {
            "spread": F.log(F.col("volatility") / F.col("level") + 1e-3),
            "long_move": F.log(moving_mean(clipped_move, LONG_WINDOW) + 1e-3),
            "short_move": F.log(moving_mean(clipped_move, SHORT_WINDOW) + 1e-3),
            "last_move": F.log(clipped_move + 2e-2),
            "big_share": F.log(
                moving_mean(was_big_move, LONG_WINDOW) + 1 / LONG_WINDOW
            ),
            "jumped": (F.col("move") > _JUMP_THRESHOLD).cast("double"),
            "pause": F.log(F.least(elapsed_runs, F.lit(1.0)) + 1e-2),
            "big_move": F.abs(F.col("next_price") - price) > price * move_threshold,
        }
    )


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``FEATURES``."""
    examples = training_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("big_move").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        F.col(name) * weight for name, weight in zip(FEATURES, weights)
    )
    return 1 / (1 + F.exp(-log_odds))
