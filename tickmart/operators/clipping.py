"""Sigma clipping: iteratively remove values far from the mean until none are removed.

Clipping runs on *bins*: value ranges with their count, mean and sum of squared deviations. A small
group is clipped in one task with one bin per value. A hot group is first aggregated into a bounded
number of bins. This is exact unless a clipping bound falls inside a bin, in which case the group
is rebinned with splits at those bounds. It takes a few passes regardless of the number of rounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from tickmart.operators.batches import (
    Columns,
    GroupedBatch,
    to_list_array,
    map_groups,
    result_schema,
)
from tickmart.operators.cuts import SPLIT_POINTS, SLICE, SliceBoundaries
from tickmart.operators.series import Series
from tickmart.schemas import COUNT, REAL
from tickmart.sources.workspace import materialize, materialize_with_metrics

# Bins per doubling in magnitude. Doubles have a bounded range, so the bin count is bounded too.
_BINS_PER_OCTAVE = 1_024
# Prevents rounding errors from clipping a value that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clipped_statistics(
    series: Series, value_col: str, sigmas: float
) -> DataFrame:
    """Return ``total`` and ``kept`` counts, ``rounds``, and clipped ``mean`` and ``stddev`` per key.

    Each round removes all remaining values more than ``sigmas`` sample standard deviations from
    their mean. ``rounds`` counts only the rounds that removed a value.
    """
    if sigmas < 1:
        raise ValueError(
            "With less than one standard deviation, every value could be dropped."
        )
    keys, series = series.keys, series.sliced()
    df = series.rows.select(
        *keys, F.col(value_col).alias("_value"), series.is_cut.alias("_hot")
    )
    singleton_bins_df = df.where("NOT _hot").selectExpr(
        *keys,
        "1L AS count",
        "_value AS mean",
        "0D AS squares",
        "_value AS low",
        "_value AS high",
    )
    result_df = _clip_bins(singleton_bins_df, keys, sigmas)
    if series.cuts:
        result_df = result_df.unionByName(
            _clip_hot_keys(materialize(df.where("_hot")), keys, sigmas)
        )
    return result_df.drop("limits", "exact")


def _clip_hot_keys(df: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    magnitude_bin = F.expr(f"floor(log2(abs(_value)) * {_BINS_PER_OCTAVE})")
    sliced_df = df.withColumn(SLICE, F.lit(0))
    bounds_df = None
    while True:
        bins_df = sliced_df.groupBy(
            *keys, SLICE, F.signum("_value"), magnitude_bin
        ).agg(
            F.count("*").alias("count"),
            F.avg("_value").alias("mean"),
            (F.var_pop("_value") * F.count("*")).alias("squares"),
            F.min("_value").alias("low"),
            F.max("_value").alias("high"),
        )
        clipped_df, metrics = materialize_with_metrics(
            _clip_bins(bins_df, keys, sigmas), exact=F.bool_and("exact")
        )
        if metrics["exact"] is not False:
            return clipped_df
        new_bounds_df = clipped_df.select(*keys, F.explode("limits").alias("limit"))
        bounds_df = (
            new_bounds_df if bounds_df is None else bounds_df.union(new_bounds_df)
        )
        split_points_df = bounds_df.groupBy(*keys).agg(
            F.sort_array(F.collect_set("limit")).alias(SPLIT_POINTS)
        )
        sliced_df = SliceBoundaries.at(split_points_df, keys).assign(df, "_value")


def _clip_bins(bins_df: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    """Run all clipping rounds. Return the statistics, the ``limits`` used and an ``exact`` flag."""

    def clip_groups(groups: GroupedBatch) -> Iterator[Columns]:
        yield groups.take(keys, groups.starts) | _run_clipping_rounds(groups, sigmas)

    schema = result_schema(
        bins_df,
        keys,
        total=COUNT,
        kept=COUNT,
        rounds=IntegerType(),
        mean=REAL,
        stddev=REAL,
        limits=ArrayType(REAL),
        exact=BooleanType(),
    )
    bin_stats_df = bins_df.select(*keys, "count", "mean", "squares", "low", "high")
    return map_groups(bin_stats_df, keys, [], clip_groups, schema)


def _run_clipping_rounds(groups: GroupedBatch, sigmas: float) -> Columns:
    bin_count = groups["count"]
    bin_mean = groups["mean"]
    bin_sum_squares = groups["squares"]
    bin_min = groups["low"]
    bin_max = groups["high"]
    starts = groups.starts
    bin_mean = bin_mean.clip(bin_min, bin_max)
    is_inlier = np.ones(len(bin_count), bool)
    rounds = np.zeros(len(starts), np.int32)
    is_exact = np.ones(len(starts), bool)
    bounds = []
    while True:
        group_min = np.minimum.reduceat(np.where(is_inlier, bin_min, np.inf), starts)
        group_max = np.maximum.reduceat(np.where(is_inlier, bin_max, -np.inf), starts)
        inlier_count = np.add.reduceat(bin_count * is_inlier, starts)
        mean = (
            np.add.reduceat(bin_count * is_inlier * bin_mean, starts) / inlier_count
        ).clip(group_min, group_max)
        sum_squares = is_inlier * (
            bin_sum_squares + bin_count * (bin_mean - groups.per_row(mean)) ** 2
        )
        variance = np.add.reduceat(sum_squares, starts) / np.maximum(
            inlier_count - 1, 1
        )
        stddev = np.where(group_min < group_max, np.sqrt(variance), 0)

        # Keep values in the half-open interval [lower, upper).
        lower = mean - sigmas * stddev * _TOLERANCE_FACTOR
        upper = np.nextafter(mean + sigmas * stddev * _TOLERANCE_FACTOR, np.inf)
        bounds += [lower, upper]
        lower = groups.per_row(lower)
        upper = groups.per_row(upper)
        straddles_bound = ((bin_min < lower) & (lower <= bin_max)) | (
            (bin_min < upper) & (upper <= bin_max)
        )
        is_exact &= ~np.logical_or.reduceat(is_inlier & straddles_bound, starts)
        is_new_outlier = is_inlier & ((bin_mean < lower) | (bin_mean >= upper))
        if not is_new_outlier.any():
            return {
                "total": np.add.reduceat(bin_count, starts),
                "kept": inlier_count,
                "rounds": rounds,
                "mean": mean,
                "stddev": stddev,
                "limits": to_list_array(np.column_stack(bounds)),
                "exact": is_exact,
            }
        rounds += np.logical_or.reduceat(is_new_outlier, starts)
        is_inlier &= ~is_new_outlier
