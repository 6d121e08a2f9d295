"""Co-movement analysis based on the similarity of daily returns.

Each coin's vector holds its mean-centred returns, with 0 for missing dates. The cosine similarity
of two vectors equals the coins' correlation if they have returns on the same dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.indicators.calendar import compute_daily_returns
from tickmart.operators.components import find_component_roots
from tickmart.operators.lookup import LookupTable
from tickmart.operators.neighbours import nearest_neighbours
from tickmart.operators.similarity import find_similar_pairs, build_similarity_edges
from tickmart.operators.vectors import Vectors

MIN_RETURNS = 30
# Coins at or above this similarity are treated as the same asset.
SAME_ASSET_THRESHOLD = 0.95


def build_return_vectors(prices: DataFrame) -> Vectors:
    """Build mean-centred return vectors, skipping coins with too few or constant daily returns."""
    return Vectors.centred(
        compute_daily_returns(prices), "coin", "day", "daily_return", MIN_RETURNS
    )


def find_correlated_pairs(
    prices: DataFrame, threshold: float = SAME_ASSET_THRESHOLD
) -> DataFrame:
    """Find coin pairs with highly correlated returns, e.g. wrapped coins or duplicate listings."""
    pairs = find_similar_pairs(build_return_vectors(prices), threshold)
    return pairs.toDF("coin_a", "coin_b", "similarity", "shared_days")


def find_comoving_groups(
    prices: DataFrame, threshold: float = SAME_ASSET_THRESHOLD
) -> DataFrame:
    """Return the root and size of each coin's connected component in the similarity graph."""
    node_roots = find_component_roots(
        build_similarity_edges(build_return_vectors(prices), threshold)
    )
    sizes = LookupTable(
        node_roots.groupBy("root").agg(F.expr("count(*) + 1 AS size")), ["root"]
    )
    members = sizes.attach(node_roots).unionByName(
        sizes.table.withColumn("node", F.col("root"))
    )
    return (
        prices.select("coin")
        .distinct()
        .join(members.withColumnRenamed("node", "coin"), "coin", "left")
        .selectExpr(
            "coin",
            "coalesce(root, coin) AS group_coin",
            "coalesce(size, 1) AS group_size",
        )
    )


def find_similar_coins(prices: DataFrame, count: int = 5) -> DataFrame:
    """Find each coin's approximate nearest neighbours by return similarity."""
    return nearest_neighbours(build_return_vectors(prices), count).withColumnRenamed(
        "id", "coin"
    )


def factor_loadings(prices: DataFrame) -> DataFrame:
    """Return each coin's loading on the first principal component of daily returns."""
    return (
        build_return_vectors(prices)
        .project_on_main_direction()
        .toDF("coin", "days", "loading")
    )
