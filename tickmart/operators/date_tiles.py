"""Repartition rows to the tasks that will write them, before they are widened or merged.

A task that writes date partitions must cover few dates, or it leaves a small file in each. A *tile*
is one task's share of a date span: large spans are hashed by key across tiles, and small ones share
a tile. Windows, aggregations and joins whose keys include ``TILE`` need no further shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.session import TILE_ROWS

TILE = "_tile"


def count_rows_by_span(
    df: DataFrame, span: Column, extra_rows: Column | int = 0
) -> Counter[int | None]:
    """Count the rows in each numbered date span, adding the ``extra_rows`` aggregate."""
    return Counter(dict(df.groupBy(span).agg(F.count("*") + extra_rows).collect()))


@dataclass(frozen=True)
class DateTiles:
    """A layout of ``count`` tiles of about ``size`` rows. ``table`` has one row per date span."""

    table: DataFrame
    size: int
    count: int

    @classmethod
    def of(cls, spark: SparkSession, row_counts: Mapping[int | None, int]) -> DateTiles:
        """Plan tiles from the output of :func:`count_rows_by_span`, with at least one per core."""
        spans = sorted(row_counts.keys() - {None})
        *offsets, total_rows = accumulate(
            (row_counts[span] for span in spans), initial=0
        )
        num_tiles = max(
            math.ceil(total_rows / TILE_ROWS.of(spark)),
            spark.sparkContext.defaultParallelism,
        )
        columns = {
            "_number": spans,
            "_before": offsets,
            "_size": [row_counts[span] for span in spans],
        }
        table = pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
        return cls(spark.createDataFrame(table), total_rows // num_tiles + 1, num_tiles)

    def deal(
        self,
        df: DataFrame,
        span: Column,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``TILE`` and repartition by it, co-locating rows with the same span and ``keys``.

        Rows are sorted by ``order_by`` before the shuffle, as similar adjacent rows compress well.
        """
        position = F.col("_before") + F.pmod(F.xxhash64(*keys), "_size")
        tile = F.zeroifnull(F.call_function("div", position, F.lit(self.size))).cast(
            "int"
        )
        joined_df = df.join(F.broadcast(self.table), span == F.col("_number"), "left")
        tiled_df = joined_df.select(*df.columns, tile.alias(TILE))
        if order_by:
            tiled_df = tiled_df.sortWithinPartitions(*order_by)
        return tiled_df.repartitionById(self.count, TILE)
