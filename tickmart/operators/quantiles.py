"""Medians and quantiles of groups that may be too large to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.cuts import SLICE, SliceBoundaries
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import Series, running_sum
from tickmart.sources.workspace import materialize, materialize_with_metrics

# Any decimal with up to this many digits round-trips through a double.
_DOUBLE_DIGITS = 15


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` per key, along with any other ``aggregates``.

    Spark's built-in median holds each group in memory, so it is used only if all groups are small.
    Otherwise groups are split by value range and only the middle slices are sorted. ``df`` is
    read several times, and ``value_col`` must not contain nulls.
    """
    boundaries = SliceBoundaries.plan(df, keys, value_col)
    if boundaries is None:
        return df.groupBy(*keys).agg(*aggregates, F.median(value_col).alias("median"))

    sliced_df = boundaries.assign(df.select(*keys, value_col), value_col)
    key_window = Window.partitionBy(*keys)
    slice_keys = [*keys, SLICE]
    rank_columns = {
        "_before": F.sum("count").over(key_window.orderBy(SLICE)) - F.col("count"),
        "_total": F.sum("count").over(key_window),
    }
    slice_counts_df = sliced_df.groupBy(*slice_keys).count().withColumns(rank_columns)
    middle_slices_df = slice_counts_df.where(
        "2 * _before <= _total AND 2 * (_before + count) >= _total"
    ).drop("count")
    rank = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    lower = F.expr(f"min(if(2 * _rank >= _total, `{value_col}`, NULL))")
    upper = F.expr(f"min(if(2 * _rank > _total, `{value_col}`, NULL))")
    medians_df = (
        LookupTable(middle_slices_df, slice_keys)
        .attach(sliced_df)
        .groupBy(*slice_keys, "_before", "_total", value_col)
        .count()
        .withColumn("_rank", rank)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )
    return (
        df.groupBy(*keys).agg(*aggregates).join(medians_df, list(keys))
        if aggregates
        else medians_df
    )


def decimal_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_error: float,
    **levels: float,
) -> DataFrame:
    """Return ``records_count`` and approximate quantiles of a decimal column per key.

    Each quantile is an actual value for that key, with a relative rank error of at most
    ``rank_error``. Sketches operate on doubles, so keys whose values would lose precision fall
    back to exact ranking.
    """
    decimal_type = df.schema[value_col].dataType
    column = F.col(value_col)
    round_tripped = column.cast("double").try_cast(decimal_type)
    loses_precision = (
        F.abs(column) >= 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    ) & ~column.eqNullSafe(round_tripped)
    sketch = F.percentile_approx(
        column.cast("double"), [*levels.values()], round(1 / rank_error)
    )
    approx_df = df.groupBy(*keys).agg(
        F.count("*").alias("records_count"),
        *(
            sketch[index].try_cast(decimal_type).alias(name)
            for index, name in enumerate(levels)
        ),
        F.bool_or(loses_precision).alias("_too_long"),
    )
    approx_df, metrics = materialize_with_metrics(
        approx_df, too_long=F.count_if("_too_long")
    )
    result_df = approx_df.where("NOT _too_long").drop("_too_long")
    if not metrics["too_long"]:
        return result_df

    fallback_df = LookupTable(
        approx_df.where("_too_long").select(*keys, "records_count"), keys
    ).attach(df)
    value_counts_df = materialize(
        fallback_df.groupBy(*keys, "records_count", value_col).count()
    )
    ranked = Series(value_counts_df, list(keys), value_col).with_running(
        _rank=running_sum(F.col("count"))
    )
    exact_quantiles = [
        F.min(F.when(F.col("_rank") >= F.col("records_count") * level, column)).alias(
            name
        )
        for name, level in levels.items()
    ]
    return result_df.unionByName(
        ranked.to_frame().groupBy(*keys, "records_count").agg(*exact_quantiles)
    )
