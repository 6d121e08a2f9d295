"""Analytics tables: all-time metrics per coin, and rolling statistics per observation.

Both are fully overwritten, so coins removed from silver are also removed from these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickmart.functions.prices import (
    price_summary_aggregates,
    relative_change,
    to_double,
)
from tickmart.layers.silver import to_price_series
from tickmart.operators.frames import with_moving_statistics
from tickmart.schemas import ANALYTICS, METRICS
from tickmart.sources.tables import Table

# Moving window sizes, measured in rows rather than elapsed time.
SHORT_WINDOW, LONG_WINDOW = WINDOWS = (7, 30)
# Dates written per task. Fewer dates give larger files, but duplicate more preceding rows.
_TILE_DAYS = 32


def compute_coin_metrics(prices: DataFrame) -> DataFrame:
    """Compute each coin's metrics and its latest price and timestamp in a single pass."""
    metrics = prices.groupBy("coin").agg(
        *price_summary_aggregates("price_usd"),
        F.max_by("price_usd", "extracted_at").alias("price_usd"),
        F.max("extracted_at").alias("extracted_at"),
    )
    return metrics.drop("volatility")


def coin_metrics(prices: DataFrame) -> DataFrame:
    """Return the all-time mean, minimum and maximum price and the row count per coin."""
    return compute_coin_metrics(prices).select(*METRICS.schema.names)


def add_rolling_statistics(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the return since the previous row, and the moving averages and volatilities."""
    means = {f"ma_{length}": ("mean", length) for length in WINDOWS}
    stddevs = {f"volatility_{length}": ("stddev", length) for length in WINDOWS}
    rows = rows.withColumn("_real", to_double("price_usd"))
    rows = rows.withColumn("_previous", F.lag("_real").over(window))
    return (
        with_moving_statistics(rows, window, "_real", **means, **stddevs)
        .withColumn("daily_return", relative_change(F.col("_real"), F.col("_previous")))
        .drop("_real", "_previous")
    )


def compute_rolling_analytics(
    prices: DataFrame, partition_by_date: bool = False
) -> DataFrame:
    """Compute each observation's return and its 7- and 30-row moving averages and volatilities.

    With ``partition_by_date``, each partition holds few dates, ready for a date-partitioned write.
    """
    series = to_price_series(prices)
    preceding_rows = LONG_WINDOW - 1
    if partition_by_date:
        analytics = series.in_date_tiles(
            add_rolling_statistics, preceding_rows, _TILE_DAYS
        )
    else:
        analytics = series.with_neighbours(
            add_rolling_statistics, preceding_rows
        ).to_frame()
    return analytics.select(*ANALYTICS.schema.names)


def rebuild_metrics(table: Table, prices: DataFrame) -> int:
    """Overwrite the metrics table. If silver is empty, the table is truncated."""
    return table.replace(coin_metrics(prices))


def rebuild_rolling(table: Table, prices: DataFrame) -> int:
    """Overwrite the rolling analytics table. If silver is empty, existing rows are preserved."""
    by_date = table.spec.dated_by is not None
    return table.replace(
        compute_rolling_analytics(prices, by_date), skip_empty=True, dealt=by_date
    )
