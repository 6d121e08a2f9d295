"""Clustering of coins by price behaviour, such as pegged, low-volatility and high-volatility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.prices import log_ratio
from tickmart.layers.silver import to_positive_price_series
from tickmart.operators.clustering import with_clusters
from tickmart.sources.workspace import materialize_with_metrics

FEATURES = ["mean_move", "total_growth", "flat_share"]


def compute_behaviour_features(prices: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute each coin's mean absolute log return, total log return and share of zero returns."""
    price = F.col("price_usd")
    previous_price = F.col("previous")
    price_double = price.cast("double")
    return (
        to_positive_price_series(prices)
        .with_shifted(previous=("price_usd", -1))
        .to_frame()
        .groupBy("coin")
        .agg(
            F.count("*").alias("count"),
            F.avg(F.abs(log_ratio(price, previous_price))).alias("mean_move"),
            log_ratio(
                F.max_by(price_double, "extracted_at"),
                F.min_by(price_double, "extracted_at"),
            ).alias("total_growth"),
            F.avg((price == previous_price).cast("double")).alias("flat_share"),
        )
        .where(F.col("count") >= min_rows)
        .drop("count")
    )


def segment_by_behaviour(prices: DataFrame, count: int = 5) -> DataFrame:
    """Cluster coins by k-means on standardised features. ``segment`` 1 is the least volatile."""
    stat_exprs = {
        name: F.expr(
            f"array(avg({name}), if(min({name}) < max({name}), stddev({name}), 0))"
        )
        for name in FEATURES
    }
    features_df, stats = materialize_with_metrics(
        compute_behaviour_features(prices), **stat_exprs
    )
    standardised = {
        f"standard_{name}": _standardise(name, *stats[name]) for name in FEATURES
    }
    clustered_df = with_clusters(
        features_df.withColumns(standardised), list(standardised), count, "segment"
    )
    return clustered_df.drop(*standardised)


def _standardise(name: str, mean: float | None, stddev: float) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
