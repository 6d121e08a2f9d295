"""Slicing a hot series by time of day, for windows that reach back a whole number of days.

A row and the instant one, seven or thirty days before it have the same time of day, so they fall
in the same slice. No slice needs another one's rows, only a summary of the hours in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import DAY, floor_div
from tickmart.operators.cuts import (
    IS_SPLIT,
    IS_OWN_ROW,
    SPLIT_POINTS,
    SLICE,
    SliceBoundaries,
)

MICROS = "_micros"
DAY_NUMBER = "_day"
SLICES = "_slices"

_TIME_OF_DAY = "_time_of_day"


@dataclass(frozen=True)
class DaySlices:
    """Rows with their timestamp as ``MICROS`` and, if any series is hot, their ``SLICE``."""

    rows: DataFrame
    keys: list[str]
    cuts: SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        window_lengths: Iterable[int],
    ) -> DaySlices:
        """Slice the hot series in ``df`` for the given ``window_lengths``, in microseconds."""
        if any(length <= 0 or length % DAY for length in window_lengths):
            raise ValueError("Every span must be a whole number of days.")
        df = df.withColumn(MICROS, F.unix_micros(time_col)).drop(time_col)
        time_of_day_df = df.withColumn(_TIME_OF_DAY, F.pmod(MICROS, F.lit(DAY)))
        boundaries = SliceBoundaries.plan(time_of_day_df, keys, _TIME_OF_DAY)
        if boundaries:
            df = boundaries.assign(time_of_day_df, _TIME_OF_DAY).drop(_TIME_OF_DAY)
        return cls(df, list(keys), boundaries)

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, SLICE] if self.cuts else self.keys

    def cells(self, *aggregates: Column) -> DataFrame:
        """Aggregate the hot series by day and slice, with each group's latest time as ``MICROS``.

        ``SLICES`` holds the number of slices in the group's series.
        """
        slice_counts_df = self.cuts.table.select(
            *self.keys, (F.size(SPLIT_POINTS) + 1).alias(SLICES)
        )
        return (
            self.rows.where(IS_SPLIT)
            .groupBy(*self.keys, floor_div(F.col(MICROS), DAY).alias(DAY_NUMBER), SLICE)
            .agg(F.max(MICROS).alias(MICROS), *aggregates)
            .join(F.broadcast(slice_counts_df), self.keys)
        )

    def with_context(self, context_df: DataFrame | None) -> DataFrame:
        """Flag the rows with ``IS_OWN_ROW`` and append context rows summarising the other hours."""
        df = self.rows.drop(IS_SPLIT).withColumn(IS_OWN_ROW, F.lit(True))
        if context_df is None:
            return df
        return df.unionByName(
            context_df.withColumn(IS_OWN_ROW, F.lit(False)), allowMissingColumns=True
        )
