"""Rolling statistics over a trailing window of days, for every row of a series.

Spark recomputes a sliding range frame for each row, which is quadratic for a high-frequency
series. This module builds each window from at most log2(rows) pre-aggregated blocks. Each slice
of a hot key holds raw rows for its own hours of each day, and two summaries for the rest of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.batches import (
    Columns,
    GroupedBatch,
    map_groups,
    result_schema,
    to_numpy,
)
from tickmart.operators.cuts import IS_OWN_ROW, SLICE
from tickmart.operators.day_slices import DAY_NUMBER, MICROS, SLICES, DaySlices
from tickmart.schemas import COUNT, REAL

Statistic = Literal["count", "mean", "stddev", "min", "max"]

# Struct on summary rows: count, mean, sum of squared deviations (M2) and maximum.
# The minimum is stored in the value column.
_SUMMARY = "_summary"


def with_trailing_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    **stat_specs: tuple[Statistic, int],
) -> DataFrame:
    """Add rolling statistics of ``value``, specified as in ``low=("min", DAY)``.

    Spans must be whole days, expressed in microseconds. Each window covers the key's rows in
    ``(time - span, time]``. ``stddev`` is the sample standard deviation, or 0 for a single row.
    """
    value_type = rows.schema[value].dataType
    stat_types = {
        "count": COUNT,
        "mean": REAL,
        "stddev": REAL,
        "min": value_type,
        "max": value_type,
    }
    spans = [span for _, span in stat_specs.values()]
    slices = DaySlices.of(rows.select(*keys, time_col, value), keys, time_col, spans)
    sliced_df = slices.with_context(
        _summarise_other_slices(slices, value) if slices.cuts else None
    )
    passthrough_cols = [*keys, MICROS, value]

    def compute_batch(groups: GroupedBatch) -> Iterator[Columns]:
        output_idx = np.flatnonzero(groups[IS_OWN_ROW])
        compute_statistic = _window_statistics(groups, output_idx, value)
        yield groups.take(passthrough_cols, output_idx) | {
            name: compute_statistic(*spec) for name, spec in stat_specs.items()
        }

    schema = result_schema(
        sliced_df,
        passthrough_cols,
        **{name: stat_types[stat] for name, (stat, _) in stat_specs.items()},
    )
    result_df = map_groups(
        sliced_df, slices.slice_keys, [MICROS], compute_batch, schema
    )
    return result_df.select(
        *keys, F.timestamp_micros(MICROS).alias(time_col), value, *stat_specs
    )


def _summarise_other_slices(slices: DaySlices, value: str) -> DataFrame:
    """For each day and slice, summarise that day's preceding and following rows separately."""
    partials_df = slices.cells(
        F.count("*").cast("double").alias("count"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    preceding_df = _running_summaries(
        partials_df, slices.keys, value, step=1, end=F.col(SLICES) - 1
    )
    following_df = _running_summaries(
        partials_df, slices.keys, value, step=-1, end=F.lit(0)
    )
    return preceding_df.unionByName(following_df)


def _running_summaries(
    partials_df: DataFrame, keys: Sequence[str], value: str, step: int, end: Column
) -> DataFrame:
    """Accumulate each day's per-slice aggregates in the direction of ``step``.

    Each running total is replicated to subsequent slices, through the next non-empty slice or
    through ``end`` if there is none.
    """
    window = Window.partitionBy(*keys, DAY_NUMBER).orderBy(F.col(SLICE) * step)
    count = F.col("count")
    offset = F.col("mean") - F.col("anchor")
    total_count = F.sum(count).over(window)
    offset_sum = F.sum(count * offset).over(window)
    sum_squares = F.sum(count * (F.col("variance") + offset * offset)).over(window)
    summary = F.struct(
        total_count.alias("count"),
        (F.col("anchor") + offset_sum / total_count).alias("mean"),
        F.greatest(
            sum_squares - offset_sum * offset_sum / total_count, F.lit(0.0)
        ).alias("squares"),
        F.max("high").over(window).alias("high"),
    )
    return (
        partials_df.withColumn("anchor", F.first("mean").over(window))
        .withColumns(
            {
                value: F.min("low").over(window),
                _SUMMARY: summary,
                "_until": F.coalesce(F.lead(SLICE).over(window), end),
            }
        )
        .where(f"_until != {SLICE}")
        .withColumn(SLICE, F.explode(F.sequence(F.col(SLICE) + step, "_until")))
        .select(*keys, SLICE, MICROS, value, _SUMMARY)
    )


def _summarise_parts(
    groups: GroupedBatch, value: str
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the minimum, maximum and moments of each raw or summary row."""
    min_values = groups.batch[value]
    values = groups[value]
    row_moments = np.stack([np.ones(len(values)), values, np.zeros(len(values))])
    if _SUMMARY not in groups.batch.column_names:
        return min_values, min_values, row_moments
    *moment_fields, max_values = groups.batch[_SUMMARY].flatten()
    max_values = pc.coalesce(max_values, min_values)
    moments = np.stack([*map(to_numpy, moment_fields)])
    # Constant values must give an exact mean and zero variance, despite rounding in the sums.
    moments[1:, to_numpy(pc.equal(min_values, max_values))] = np.nan
    return min_values, max_values, np.where(np.isnan(moments), row_moments, moments)


def _window_statistics(
    groups: GroupedBatch, output_idx: np.ndarray, value: str
) -> Callable:
    """Return a function that maps a statistic and span to one result per row in ``output_idx``."""
    micros = groups[MICROS]
    min_values, max_values, moments = _summarise_parts(groups, value)

    @cache
    def find_window_starts(span: int) -> np.ndarray:
        starts_by_group = [
            start + np.searchsorted(times, times - span, side="right")
            for start, times in zip(groups.starts, np.split(micros, groups.starts[1:]))
        ]
        return np.concatenate(starts_by_group)[output_idx]

    @cache
    def compute_moments(span: int) -> np.ndarray:
        return _aggregate_ranges(
            moments, find_window_starts(span), output_idx, _merge_moments
        )

    def compute_extremum(values: pa.Array, sort_order: str, span: int) -> pa.Array:
        sorted_idx = pc.array_sort_indices(values, order=sort_order).to_numpy()
        ranks = np.empty((1, len(values)), np.int64)
        ranks[0, sorted_idx] = np.arange(len(values))
        return values.take(
            sorted_idx[
                _aggregate_ranges(
                    ranks, find_window_starts(span), output_idx, np.minimum
                )[0]
            ]
        )

    def compute_statistic(stat: Statistic, span: int) -> np.ndarray | pa.Array:
        if stat == "min":
            return compute_extremum(min_values, "ascending", span)
        if stat == "max":
            return compute_extremum(max_values, "descending", span)
        count, mean, m2 = compute_moments(span)
        if stat == "stddev":
            return np.sqrt(m2 / np.maximum(count - 1, 1))
        return mean if stat == "mean" else count.astype(np.int64)

    return compute_statistic


def _aggregate_ranges(
    blocks: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray, merge: Callable
) -> np.ndarray:
    """Merge the columns of ``blocks`` over each inclusive range ``[first_idx, last_idx]``.

    Uses binary lifting: blocks double in length at each step, and a range merges one block for
    each set bit of ``last_idx - first_idx``.
    """
    totals = blocks[:, last_idx]
    position = first_idx.copy()
    remaining = last_idx - first_idx
    for level in range(int(remaining.max(initial=0)).bit_length()):
        block_size = 1 << level
        active_idx = np.flatnonzero(remaining & block_size)
        totals[:, active_idx] = merge(
            totals[:, active_idx], blocks[:, position[active_idx]]
        )
        position[active_idx] += block_size
        blocks = merge(blocks[:, :-block_size], blocks[:, block_size:])
    return totals


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge count, mean and M2 (Chan et al., 1979) without catastrophic cancellation."""
    count = left[0] + right[0]
    mean_shift = (right[1] - left[1]) * right[0] / count
    m2 = left[2] + right[2] + (right[1] - left[1]) * mean_shift * left[0]
    return np.stack([count, left[1] + mean_shift, m2])
