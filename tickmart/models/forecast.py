"""One linear model, shared by all coins, that forecasts the next log return."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickmart.functions.prices import to_double
from tickmart.layers.analytics import LONG_WINDOW, WINDOWS
from tickmart.layers.silver import to_positive_price_series
from tickmart.models.holdout import split_and_aggregate
from tickmart.operators.frames import with_moving_statistics

log = logging.getLogger(__name__)

FEATURES = ["last_return", *(f"above_ma_{length}" for length in WINDOWS)]

_TERMS = ["1D", *FEATURES, "actual"]


@dataclass(frozen=True)
class ReturnForecast:
    """A fitted model and its held-out rows. Figures that lack the rows for them are ``None``.

    Attributes:
        rows: ``coin``, ``extracted_at``, ``predicted``, and ``actual`` unless the row is newest.
        weights: the intercept, then one weight for each of ``FEATURES``.
        error: root mean squared error on the held-out rows.
        no_change_error: the same for the forecast that the price stays as it is.
    """

    rows: DataFrame
    weights: list[float] | None
    error: float | None
    no_change_error: float | None


def forecast_returns(prices: DataFrame, held_out_from: datetime) -> ReturnForecast:
    """Fit least squares to the steps that end before ``held_out_from``, and score all later rows.

    The cluster adds up the products of the features, and the fit follows from that small matrix.
    """
    series = to_positive_price_series(prices)
    featured = series.with_neighbours(
        _add_features, before=LONG_WINDOW - 1, after=1
    ).to_frame()
    pairs = combinations_with_replacement(_TERMS, 2)
    products = F.array(*(F.expr(f"sum({left} * {right})") for left, right in pairs))
    split = split_and_aggregate(
        featured.where("last_return IS NOT NULL"),
        held_out_from,
        [*FEATURES, "actual"],
        lambda _: F.lit(None),
        products.alias("products"),
    )

    weights, predicted = None, F.lit(None).cast("double")
    if training := split.training.collect():
        weights = _solve_normal_equations(training[0].products)
        predicted = sum(F.expr(term) * weight for term, weight in zip(_TERMS, weights))
    rows = split.held_out.select(
        "coin", "extracted_at", predicted.alias("predicted"), "actual"
    )
    error, no_change_error = rows.selectExpr(
        "sqrt(avg(pow(actual - predicted, 2)))", "sqrt(avg(pow(actual, 2)))"
    ).first()
    log.info(
        "next return: held-out error %s, against %s for no change",
        error,
        no_change_error,
    )
    return ReturnForecast(rows, weights, error, no_change_error)


def _add_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
    price = F.col("real")
    neighbours = {
        "previous": F.lag(price).over(window),
        "next": F.lead(price).over(window),
        "next_time": F.lead("extracted_at").over(window),
    }
    means = {f"ma_{length}": ("mean", length) for length in WINDOWS}
    features = {
        "last_return": F.log(price / F.col("previous")),
        **{f"above_{mean}": F.log(price / F.col(mean)) for mean in means},
        "actual": F.log(F.col("next") / price),
    }
    rows = rows.withColumn("real", to_double("price_usd")).withColumns(neighbours)
    return with_moving_statistics(rows, window, "real", **means).withColumns(features)


def _solve_normal_equations(upper_triangle: list[float]) -> list[float]:
    """Solve the normal equations, given the sums of products of ``_TERMS`` row by row."""
    products = np.zeros((len(_TERMS), len(_TERMS)))
    products[np.triu_indices_from(products)] = upper_triangle
    products += np.triu(products, 1).T
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1])[0].tolist()
