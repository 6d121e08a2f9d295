"""Skew-resistant window functions over keyed, ordered series.

``Window.partitionBy(key)`` sends all rows of a key to one task. :class:`Series` splits large
series into slices and supplies the context each slice needs: overlapping rows from adjacent
slices, or the aggregate of all preceding slices. Results match those of a standard window. If no
series needs splitting, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tickmart.functions.clock import DAY, floor_div
from tickmart.operators.cuts import IS_SPLIT, IS_OWN_ROW, SLICE, SliceBoundaries
from tickmart.operators.date_tiles import TILE, DateTiles, count_rows_by_span
from tickmart.sources.workspace import materialize

_SPAN = "_span"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the start of a series through the current row.

    Attributes:
        fold: aggregate function applied to the ordered values.
        combine: merges the aggregate of preceding slices with the result within a slice.
        total: computes a slice total from unordered values and the order column. Required when
            ``fold`` depends on row order.
        exclusive: exclude the current row. Requires an ordering without ties.
    """

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    total: Callable[[Column, Column], Column] | None = None
    exclusive: bool = False

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within a single slice."""
        frame = (
            window.rowsBetween(Window.unboundedPreceding, -1)
            if self.exclusive
            else window
        )
        return self.fold(self.value).over(frame)


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda prefix, current: F.coalesce(prefix + current, current, prefix),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_last(value: Column, exclusive: bool = False) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda prefix, current: F.coalesce(current, prefix),
        lambda values, order: F.max_by(values, F.when(values.isNotNull(), order)),
        exclusive,
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by the ``order`` column, with chainable operations.

    The first operation that needs slices runs two small jobs to compute the boundaries (``cuts``).
    Subsequent running aggregates reuse those slices and do not shuffle the rows again.

    Filter with :meth:`where` rather than filtering the input. Planning then counts the
    ``unfiltered`` rows, which Parquet can do without scanning any column.
    """

    rows: DataFrame
    keys: list[str]
    order: str
    cuts: SliceBoundaries | None = None
    planned: bool = False
    unfiltered: DataFrame | None = None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, IS_SPLIT, SLICE] if self.cuts else self.keys

    @property
    def is_cut(self) -> Column:
        """Whether a row's series is split across slices."""
        return F.col(IS_SPLIT) if self.cuts else F.lit(False)

    def to_frame(self) -> DataFrame:
        """Return the DataFrame without the internal slice columns."""
        return self.rows.drop(IS_SPLIT, SLICE)

    def where(self, condition: Column | str) -> Series:
        return replace(
            self, rows=self.rows.where(condition), unfiltered=self._all_rows()
        )

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``func``, which must preserve the key, order and slice values of retained rows."""
        return replace(self, rows=func(self.rows))

    def settled(self) -> Series:
        """Materialize a sliced series so running aggregates do not recompute its lineage.

        This is worthwhile after a highly selective filter.
        """
        return self.transform(materialize) if self.cuts else self

    def with_shifted(self, **shifts: tuple[str, int]) -> Series:
        """Add lag and lead columns: ``previous=("price", -1)``, ``following=("price", 1)``."""
        offsets = [0, *(offset for _, offset in shifts.values())]

        def add_shifted_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: F.lead(*shift).over(window) for name, shift in shifts.items()}
            )

        return self.with_neighbours(
            add_shifted_columns, before=-min(offsets), after=max(offsets)
        )

    def with_neighbours(
        self,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> Series:
        """Apply ``func(df, window)``, which may look ``before`` rows back and ``after`` ahead."""
        padded = self.padded(before, after)
        return replace(
            padded,
            rows=func(padded.rows, padded._window()).where(IS_OWN_ROW).drop(IS_OWN_ROW),
        )

    def in_date_tiles(
        self, func: Callable[[DataFrame, WindowSpec], DataFrame], before: int, days: int
    ) -> DataFrame:
        """Compute the result of :meth:`with_neighbours`, partitioned into spans of ``days`` days.

        The order column must be a timestamp. An initial window replicates each row to the later
        spans whose lookback includes it. The derived columns can then be written to date
        partitions without being shuffled.
        """
        span = floor_div(F.unix_micros(self.order), days * DAY)
        span_sizes = count_rows_by_span(
            self.rows, span, before * F.approx_count_distinct(F.hash(*self.keys))
        )
        # Number only non-empty spans, so long gaps in the history cause no extra replication.
        spans = sorted(span_sizes.keys() - {None})
        tiles = DateTiles.of(
            self.rows.sparkSession, dict(enumerate(map(span_sizes.get, spans), 1))
        )
        padded = self.padded(before)
        window = padded._window()
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        last_dependent_span = F.coalesce(
            F.lead("_home", before).over(window), F.max("_home").over(full_window)
        )
        replicated_df = (
            # Sorting lets the shuffle data compress to less than half the size.
            padded.rows.sortWithinPartitions(*self.keys, self.order)
            .withColumn(
                "_home", F.array_position(F.lit(spans).cast("array<bigint>"), span)
            )
            .withColumn("_until", last_dependent_span)
            .withColumn(_SPAN, F.explode_outer(F.sequence("_home", "_until")))
            .withColumn(
                IS_OWN_ROW, F.col(IS_OWN_ROW) & F.col(_SPAN).eqNullSafe(F.col("_home"))
            )
            .drop("_home", "_until")
        )
        tiled_df = tiles.deal(replicated_df, F.col(_SPAN), padded.slice_keys)
        tile_window = Window.partitionBy(*padded.slice_keys, _SPAN, TILE).orderBy(
            self.order
        )
        return (
            func(tiled_df, tile_window)
            .where(IS_OWN_ROW)
            .drop(IS_OWN_ROW, IS_SPLIT, SLICE, _SPAN, TILE)
        )

    def with_running(self, **aggregates: RunningAggregate) -> Series:
        """Add running aggregates. Rows that tie on the order column get the same value."""
        series = self.sliced()
        window = series._window()
        slice_aggregates = {name: agg.over(window) for name, agg in aggregates.items()}
        df = series.rows.withColumns(slice_aggregates)
        if series.cuts:
            prefix_df = F.broadcast(series._earlier_totals(aggregates))
            combined = {
                name: agg.combine(F.col(f"_earlier.{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
            df = df.join(prefix_df, [*self.keys, SLICE], "left").withColumns(combined)
        return replace(series, rows=df.drop("_earlier"))

    def numbered(self, output_col: str) -> Series:
        """Add a 1-based row number within each series."""
        return self.with_running(**{output_col: running_sum(F.lit(1))})

    def sliced(self) -> Series:
        """Assign each row to exactly one slice of bounded size."""
        if self.planned:
            return self
        boundaries = SliceBoundaries.plan(
            self.rows, self.keys, self.order, total=self._all_rows().count()
        )
        df = boundaries.assign(self.rows, self.order) if boundaries else self.rows
        return replace(self, rows=df, cuts=boundaries, planned=True)

    def padded(self, before: int = 0, after: int = 0) -> Series:
        """Build slices padded with at least ``before`` preceding and ``after`` following rows.

        ``IS_OWN_ROW`` is false for padding rows. The ordering must have no ties within a series.
        """
        df = self.to_frame()
        boundaries = SliceBoundaries.plan(
            df, self.keys, self.order, max(before, after), self._all_rows().count()
        )
        if boundaries:
            df = boundaries.overlap(df, self.order, before > 0, after > 0)
        else:
            df = df.withColumn(IS_OWN_ROW, F.lit(True))
        return replace(self, rows=df, cuts=boundaries, planned=True)

    def _all_rows(self) -> DataFrame:
        return self.rows if self.unfiltered is None else self.unfiltered

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(self.order)

    def _earlier_totals(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of each split series, aggregating all preceding slices."""
        order = F.col(self.order)
        slice_totals = [
            (agg.total(agg.value, order) if agg.total else agg.fold(agg.value)).alias(
                name
            )
            for name, agg in aggregates.items()
        ]
        slice_window = Window.partitionBy(*self.keys, IS_SPLIT).orderBy(SLICE)
        prefix_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = [
            agg.fold(F.col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self.rows.where(IS_SPLIT)
            .groupBy(*self.slice_keys)
            .agg(*slice_totals)
            .select(*self.keys, SLICE, F.struct(*prefix_totals).alias("_earlier"))
        )


def group_into_chunks(
    df: DataFrame, keys: list[str], order_col: str, chunk_size: int, chunk_col: str
) -> GroupedData:
    """Group each key's rows into consecutive chunks, numbered from 1 in ``chunk_col``."""
    numbered_df = Series(df, keys, order_col).numbered("_place").to_frame()
    return numbered_df.groupBy(
        *keys, F.expr(f"(_place - 1) DIV {chunk_size} + 1").alias(chunk_col)
    )
