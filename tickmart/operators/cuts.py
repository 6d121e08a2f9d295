"""Split long ordered series into consecutive slices of roughly equal size.

Split points are sampled from the rows, as in range partitioning, so a burst is split as finely as
a long history. Sampling only determines how the work is divided. Every row is processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.hot_keys import SAMPLES_PER_BUCKET, salt_bucket_size
from tickmart.session import ROWS_PER_CHUNK

SPLIT_POINTS = "_points"
IS_SPLIT = "_is_cut"
SLICE = "_slice"
# False for rows copied into a slice only as context.
IS_OWN_ROW = "_own"

_STEP = "_step"


@dataclass(frozen=True)
class SliceBoundaries:
    """Split points that divide each hot series into ranges (steps), which are grouped into slices.

    Attributes:
        table: one row per split series, with its keys and sorted ``SPLIT_POINTS``. It describes
            at most about ``MAX_CHUNKS`` slices, regardless of data size.
        most: the maximum number of split points in any series.
        steps: steps per slice. More than one lets slices overlap by a small fraction.
    """

    keys: list[str]
    table: DataFrame
    most: int
    steps: int = 1

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        margin: int = 0,
        total: int | None = None,
    ) -> SliceBoundaries | None:
        """Choose split points for series too long for one task. Return ``None`` if there are none.

        With a ``margin``, each step spans that many sampled rows, so it is guaranteed to hold at
        least that many rows. A table without keys is a single series and is always distributed
        across the cores. Pass the row count or an upper bound as ``total`` to skip counting ``df``.
        """
        spark = df.sparkSession
        total = df.count() if total is None else total
        rows_per_slice = ROWS_PER_CHUNK.of(spark)
        if not keys:
            rows_per_slice = min(
                rows_per_slice, total // spark.sparkContext.defaultParallelism
            )
        rows_per_slice = salt_bucket_size(spark, max(rows_per_slice, margin, 1), total)
        if total < 2 * rows_per_slice:
            return None

        samples_per_step = margin or min(SAMPLES_PER_BUCKET, rows_per_slice)
        steps_per_slice = (
            min(SAMPLES_PER_BUCKET, rows_per_slice // margin) if margin else 1
        )
        split_points_df = (
            df.select(*keys, order_col)
            .sample(steps_per_slice * samples_per_step / rows_per_slice, seed=0)
            .withColumn(
                "_place",
                F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)),
            )
            .where(F.col("_place") % samples_per_step == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(order_col)).alias(SPLIT_POINTS))
            .where(F.size(SPLIT_POINTS) >= 2 * steps_per_slice)
        )
        boundaries = cls.at(split_points_df, keys)
        return replace(boundaries, steps=steps_per_slice) if boundaries.most else None

    @classmethod
    def at(cls, split_points_df: DataFrame, keys: Sequence[str]) -> SliceBoundaries:
        """Collect a bounded table of split points so that every use sees the same slices."""
        arrow_table = split_points_df.toArrow()
        max_points = (
            pc.max(pc.list_value_length(arrow_table[SPLIT_POINTS])).as_py() or 0
        )
        return cls(
            list(keys),
            split_points_df.sparkSession.createDataFrame(
                arrow_table, split_points_df.schema
            ),
            max_points,
        )

    def assign(self, df: DataFrame, order_col: str) -> DataFrame:
        """Add ``IS_SPLIT`` and each row's ``SLICE``, which is 0 if its series is not split."""
        with_step_df = self._with_step(df, order_col)
        return with_step_df.withColumn(SLICE, F.expr(self._slice_of(_STEP))).drop(_STEP)

    def overlap(
        self, df: DataFrame, order_col: str, before: bool, after: bool
    ) -> DataFrame:
        """Like :meth:`assign`, but also copy the preceding or following step into each slice."""
        first_slice = self._slice_of(f"{_STEP} - int({IS_SPLIT} AND {after})")
        last_slice = self._slice_of(f"{_STEP} + int({IS_SPLIT} AND {before})")
        return (
            self._with_step(df, order_col)
            .withColumn(
                SLICE, F.expr(f"explode(sequence({first_slice}, {last_slice}))")
            )
            .withColumn(IS_OWN_ROW, F.expr(f"{SLICE} = {self._slice_of(_STEP)}"))
            .drop(_STEP)
        )

    def _slice_of(self, step_expr: str) -> str:
        return f"int(({step_expr}) DIV {self.steps})"

    def _with_step(self, df: DataFrame, order_col: str) -> DataFrame:
        """Add each row's step index (the number of split points at or before it) by binary search.

        The search is unrolled into one projection per iteration so that it runs in generated code.
        """
        if self.keys:
            df = df.join(F.broadcast(self.table), self.keys, "left")
        else:
            df = df.withColumn(SPLIT_POINTS, self.table.scalar())
        df = df.withColumns({IS_SPLIT: F.isnotnull(SPLIT_POINTS), _STEP: F.lit(0)})
        for power in reversed(range(self.most.bit_length())):
            stride = 1 << power
            should_advance = (
                f"get({SPLIT_POINTS}, {_STEP} + {stride - 1}) <= `{order_col}`"
            )
            df = df.withColumn(
                _STEP, F.expr(f"{_STEP} + if({should_advance}, {stride}, 0)")
            )
        return df.drop(SPLIT_POINTS)
