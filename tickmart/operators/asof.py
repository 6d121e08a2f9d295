"""As-of joins: match the latest row at or before a timestamp, with no staleness limit.

An as-of join written as an inequality join pairs every row with all earlier ones. These
operators use aggregates and running windows instead, so they scale linearly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.clock import explode_range, micros_between
from tickmart.operators.cuts import IS_OWN_ROW, SLICE
from tickmart.operators.day_slices import DAY_NUMBER, MICROS, SLICES, DaySlices
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import Series, running_last
from tickmart.sources.workspace import materialize

LATEST_TIME = "_newest"


def latest_by_key(
    df: DataFrame, keys: Sequence[str], time_col: str, *value_cols: str
) -> DataFrame:
    """Return the latest row per key. Map-side partial aggregation avoids skew from hot keys."""
    latest_values = [F.max_by(name, time_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*latest_values, F.max(time_col).alias(time_col))


def latest_with_lookbacks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    horizons: Mapping[str, int],
    latest: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row per key, with its as-of match at each lookback horizon.

    Horizons are in microseconds. Each adds ``value_<name>`` and ``time_<name>``, which are null
    if the history is too short. All horizons are computed in one aggregation. An initial pass
    finds the latest row per key, unless those rows are provided as ``latest``.
    """
    if latest is None:
        latest = latest_by_key(df, keys, time_col)
    latest_times = LookupTable(
        latest.select(*keys, F.col(time_col).alias(LATEST_TIME)), keys
    )
    df = _with_latest_time(df.select(*keys, time_col, value_col), latest_times)
    return lookbacks_from_latest(df, keys, time_col, value_col, horizons)


def lookbacks_from_latest(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    horizons: Mapping[str, int],
) -> DataFrame:
    """Compute :func:`latest_with_lookbacks` for rows that already have ``LATEST_TIME``."""
    age = micros_between(time_col, LATEST_TIME)
    agg_exprs = [
        F.max_by(value_col, time_col).alias(value_col),
        F.max(time_col).alias(time_col),
    ]
    for name, horizon in horizons.items():
        eligible_time = F.when(age >= horizon, F.col(time_col))
        agg_exprs.append(F.max_by(value_col, eligible_time).alias(f"value_{name}"))
        agg_exprs.append(F.max(eligible_time).alias(f"time_{name}"))
    return df.groupBy(*keys).agg(*agg_exprs)


def with_lookbacks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    horizons: Mapping[str, int],
) -> DataFrame:
    """Add ``value_<name>`` to each row, from its key's latest row at least that horizon older.

    Horizons must be whole days, expressed in microseconds.
    """
    slices = DaySlices.of(
        df.select(*keys, time_col, value_col), keys, time_col, horizons.values()
    )
    df = slices.with_context(
        _carry_forward_rows(slices, value_col) if slices.cuts else None
    )
    window = Window.partitionBy(*slices.slice_keys).orderBy(MICROS)
    lookback_cols = {
        f"value_{name}": F.last(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, -horizon)
        )
        for name, horizon in horizons.items()
    }
    matched_df = df.withColumns(lookback_cols).where(IS_OWN_ROW)
    return matched_df.select(
        *keys, F.timestamp_micros(MICROS).alias(time_col), value_col, *lookback_cols
    )


def join_as_of(
    df: DataFrame, quotes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Give every row the other columns of its key's last quote at or before ``time``, or nulls.

    The quotes are merged with the distinct keys and times of ``rows``, which turns the match into
    a join on equal values. Without ``keys``, the quotes are a single series of any length. They
    are read several times.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in quotes.columns if name not in join_keys]
    distinct_keys_df = materialize(df.select(*join_keys).distinct())
    timeline = distinct_keys_df.unionByName(
        quotes.select(*join_keys, F.struct(*value_cols).alias("_quote")),
        allowMissingColumns=True,
    )
    series = Series(timeline, list(keys), time_col)
    filled_df = series.with_running(_standing=running_last(F.col("_quote"))).to_frame()
    matched_df = filled_df.where("_quote IS NULL").select(*join_keys, "_standing.*")
    return LookupTable(matched_df, join_keys).attach(df)


def _with_latest_time(df: DataFrame, latest_times: LookupTable) -> DataFrame:
    """Add each key's latest timestamp as ``LATEST_TIME``.

    Most keys share the timestamp of the last run. If there are too many keys to broadcast, the
    most common timestamp is used as a literal and only the exceptions are joined.
    """
    if latest_times.small:
        return latest_times.attach(df)
    time_counts = latest_times.table.groupBy(
        F.unix_micros(LATEST_TIME).alias("micros")
    ).count()
    most_common_time = F.timestamp_micros(
        F.lit(time_counts.agg(F.max_by("micros", "count")).first()[0])
    )
    exceptions = LookupTable(
        latest_times.table.where(F.col(LATEST_TIME) != most_common_time),
        latest_times.keys,
    )
    return exceptions.attach(df, "left").withColumn(
        LATEST_TIME, F.coalesce(LATEST_TIME, most_common_time)
    )


def _carry_forward_rows(slices: DaySlices, value_col: str) -> DataFrame:
    """Replicate rows that are still the as-of match when another time-of-day slice begins.

    The last row of a (day, slice) cell stays valid until the next non-empty cell, so it is copied
    to every slice up to that one, wrapping around the day boundary if needed.
    """
    cell = F.col(DAY_NUMBER) * F.col(SLICES) + F.col(SLICE)
    cells_to_next = (
        F.lead(cell).over(Window.partitionBy(*slices.keys).orderBy(MICROS)) - cell
    )
    return (
        slices.cells(F.max_by(value_col, MICROS).alias(value_col))
        .withColumn("_copies", F.least(cells_to_next, F.col(SLICES) - 1))
        .withColumn("_ahead", explode_range(F.lit(1), F.col("_copies").cast("int")))
        .selectExpr(
            *slices.keys, value_col, MICROS, f"({SLICE} + _ahead) % {SLICES} AS {SLICE}"
        )
    )
