"""Exponential moving averages (EMAs), where each row depends on all preceding rows.

The recurrence is linear, so each slice can be smoothed independently and corrected afterwards.
Hot keys need one extra pass to compute the initial average of each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.operators.batches import Columns, GroupedBatch, map_groups, result_schema
from tickmart.operators.cuts import IS_SPLIT, SLICE
from tickmart.operators.series import Series
from tickmart.schemas import COUNT, REAL


def with_exponential_averages(
    series: Series,
    value_col: str,
    decays: Mapping[str, float | str],
    start: float = np.nan,
) -> DataFrame:
    """Add one EMA column per decay: ``decay * previous_average + (1 - decay) * value``.

    A decay is a number, or the name of a column that is constant within each series. The initial
    average is ``start``, which defaults to the first value of each series.
    """
    df = series.to_frame()
    input_cols = df.columns

    def append_averages(groups: GroupedBatch, averages: Columns) -> Columns:
        return {name: groups.batch[name] for name in input_cols} | averages

    schema = result_schema(df, input_cols, **dict.fromkeys(decays, REAL))
    return map_exponential_averages(
        series, value_col, decays, append_averages, schema, start
    )


def map_exponential_averages(
    series: Series,
    value_col: str,
    decays: Mapping[str, float | str],
    func: Callable[[GroupedBatch, Columns], Columns],
    schema: StructType,
    start: float = np.nan,
) -> DataFrame:
    """Apply ``func`` to complete slices and their EMAs (see :func:`with_exponential_averages`).

    ``func`` runs in the task that computes the EMAs, so it can aggregate them locally without
    transferring the per-row averages.
    """
    series = series.sliced()
    df = series.rows
    if series.cuts:
        initial_df = F.broadcast(
            _initial_slice_averages(series, value_col, decays, start)
        )
        df = df.join(initial_df, [*series.keys, SLICE], "left")

    def compute_averages(groups: GroupedBatch) -> Iterator[Columns]:
        values, averages = groups[value_col], {}
        for name, decay in decays.items():
            previous_ema = (
                groups[name][groups.starts]
                if name in groups.batch.column_names
                else np.nan
            )
            initial_ema = np.where(np.isnan(previous_ema), start, previous_ema)
            averages[name] = _smooth_rows(values, decay, groups, initial_ema)
        yield func(groups, averages)

    return map_groups(df, series.slice_keys, [series.order], compute_averages, schema)


def linear_scan(factors: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = factors[i] * y[i - 1] + addends[i]`` in log2(rows) vectorised steps.

    A factor of 0 starts a new series.
    """
    factors = factors.copy()
    sums = addends.copy()
    shift = 1
    while factors[shift:].any():
        sums[shift:] += factors[shift:] * sums[:-shift]
        factors[shift:] = factors[shift:] * factors[:-shift]
        shift *= 2
    return sums


def _initial_slice_averages(
    series: Series, value_col: str, decays: Mapping[str, float | str], start: float
) -> DataFrame:
    """Return one row per slice of each split series, with the EMAs just before that slice."""
    df = series.rows
    slice_keys = [*series.keys, SLICE]
    ema_types = dict.fromkeys(decays, REAL)
    passthrough_cols = [
        *slice_keys,
        *{decay for decay in decays.values() if isinstance(decay, str)},
    ]

    def summarise_slices(groups: GroupedBatch) -> Iterator[Columns]:
        values, last_idx = groups[value_col], groups.lasts
        local_emas = {
            name: _smooth_rows(values, decay, groups)[last_idx]
            for name, decay in decays.items()
        }
        slice_stats = {"_rows": groups.sizes, "_first": values[groups.starts]}
        yield groups.take(passthrough_cols, groups.starts) | slice_stats | local_emas

    def propagate_averages(slices: GroupedBatch) -> Iterator[Columns]:
        result = {name: slices.batch[name] for name in slice_keys}
        for name, decay in decays.items():
            slice_decays = _decay_per_row(decay, slices) ** slices["_rows"]
            final_emas = _smooth(
                slices["_first"], slices[name], slice_decays, slices, start
            )
            result[name] = np.roll(final_emas, 1)
            result[name][slices.starts] = start
        yield result

    summary_df = map_groups(
        df.where(IS_SPLIT).select(*passthrough_cols, series.order, value_col),
        slice_keys,
        [series.order],
        summarise_slices,
        result_schema(df, passthrough_cols, _rows=COUNT, _first=REAL, **ema_types),
    )
    return map_groups(
        summary_df,
        series.keys,
        [SLICE],
        propagate_averages,
        result_schema(df, slice_keys, **ema_types),
    )


def _decay_per_row(decay: float | str, groups: GroupedBatch) -> np.ndarray:
    return (
        groups[decay]
        if isinstance(decay, str)
        else np.full(groups.batch.num_rows, decay)
    )


def _smooth_rows(
    values: np.ndarray,
    decay: float | str,
    groups: GroupedBatch,
    initial_ema: np.ndarray | float = np.nan,
) -> np.ndarray:
    return _smooth(values, values, _decay_per_row(decay, groups), groups, initial_ema)


def _smooth(
    first_values: np.ndarray,
    local_emas: np.ndarray,
    decays: np.ndarray,
    groups: GroupedBatch,
    initial_ema: np.ndarray | float,
) -> np.ndarray:
    """Return the corrected EMA after each step, where a step is one row or a whole slice.

    ``local_emas`` holds each step's result when seeded with its own first value. The difference
    between the actual starting EMA and that seed is scaled by ``decays`` and added as a
    correction. Working with differences keeps the EMA of a constant series exact.
    """
    differences = np.roll(local_emas, 1) - first_values
    differences[groups.starts] = np.nan_to_num(
        initial_ema - first_values[groups.starts]
    )
    carry_factors = decays.copy()
    carry_factors[groups.starts] = 0
    return local_emas + linear_scan(carry_factors, decays * differences)
