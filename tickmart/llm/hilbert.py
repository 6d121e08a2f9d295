"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Uses only DataFrame expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickmart.sources.workspace import materialize, materialize_with_metrics

PLACEMENT_COLUMNS = ("curve_index", "run", "shard", "slot")

# Caps the size of the boundary table held by every task. Beyond this limit, runs grow instead.
_MAX_RUNS = 1 << 18


@dataclass(frozen=True)
class _RangeBoundaries:
    """A literal array of boundaries that splits a sort key into ranges of equal weight.

    Each non-empty range has one entry with ``part`` (range index), ``first`` (minimum key) and
    ``rank`` (number of preceding rows).
    """

    entries: Column
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, n_ranges: int, weight: Column
    ) -> _RangeBoundaries:
        """Compute exact boundaries over all rows, aggregating equal keys before the shuffle."""
        keyed_df = df.select(key.alias("key"), weight.alias("weight"))
        key_totals = keyed_df.groupBy("key").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("n")
        )
        # Range partitioning samples randomly, so checkpoint to give both readers the same bounds.
        partitioned_df, metrics = materialize_with_metrics(
            key_totals.repartitionByRange("key").withColumn(
                "span", F.spark_partition_id()
            ),
            total=F.sum("weight"),
        )
        global_window = Window.orderBy("span")
        span_window = Window.partitionBy("span").orderBy("key")
        span_totals = partitioned_df.groupBy("span").agg(
            F.sum("weight").alias("weight"), F.sum("n").alias("n")
        )
        span_offsets = span_totals.select(
            "span",
            _before("weight", global_window).alias("earlier_weight"),
            _before("n", global_window).alias("earlier_rows"),
        )
        ranked_df = partitioned_df.join(F.broadcast(span_offsets), "span").select(
            "key",
            (F.col("earlier_weight") + _before("weight", span_window)).alias("before"),
            (F.col("earlier_rows") + _before("n", span_window)).alias("rank"),
        )
        range_id = F.expr(
            f"int(CAST(before AS DECIMAL(20)) * {n_ranges} DIV {metrics['total'] or 1})"
        )
        entries_df = (
            ranked_df.groupBy(range_id.alias("part"))
            .agg(F.min_by("key", "rank").alias("first"), F.min("rank").alias("rank"))
            .agg(
                F.sort_array(F.collect_list(F.struct("part", "first", "rank"))).alias(
                    "entries"
                )
            )
        )
        entries_json, count = entries_df.select(
            F.to_json("entries"), F.size("entries")
        ).first()
        return cls(
            F.from_json(F.lit(entries_json), entries_df.schema["entries"].dataType),
            count,
        )

    def entry(self, key: Column) -> Column:
        """Binary-search for the entry whose range contains ``key``. Null maps to the first."""
        steps = F.lit(
            [1 << bit for bit in reversed(range(self.count.bit_length() or 1))]
        )

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(self.entries, index + step)["first"] <= key
            return F.when(can_advance, index + step).otherwise(index)

        return F.get(self.entries, F.aggregate(steps, F.lit(0), advance))


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a grid point (Skilling, 2004).

    The coordinate bits are interleaved into one integer. Starting from the most significant, each
    bit then inverts or swaps the bits of all finer levels, producing the Gray code of the index.
    """
    n_dims = len(coordinates)
    if not 1 <= n_dims * bits <= 62:
        raise ValueError("The curve needs between 1 and 62 bits over all dimensions.")

    def lshift(value: Column, n_bits: Column | int) -> Column:
        return F.call_function("shiftleft", value.cast("long"), F.lit(n_bits))

    def rshift(value: Column, n_bits: Column | int) -> Column:
        return F.call_function("shiftright", value, F.lit(n_bits))

    def interleave(code: Column, coord: Column) -> Column:
        spread = (
            lshift(F.getbit(coord, F.lit(level)), level * n_dims)
            for level in range(bits)
        )
        return sum(spread, lshift(code, 1))

    def invert_or_swap(code: Column, bit: Column) -> Column:
        axis = n_dims - 1 - bit % n_dims
        first_axis_mask = sum(1 << level * n_dims + n_dims - 1 for level in range(bits))
        low_mask = (lshift(F.lit(1), bit - bit % n_dims) - 1).bitwiseAND(
            first_axis_mask
        )
        diff_bits = code.bitwiseXOR(lshift(code, axis)).bitwiseAND(low_mask)
        swap_mask = diff_bits.bitwiseOR(rshift(diff_bits, axis))
        return code.bitwiseXOR(
            F.when(F.getbit(code, bit) == 1, low_mask).otherwise(swap_mask)
        )

    code = F.aggregate(F.array(*coordinates), F.lit(0).cast("long"), interleave)
    gray_code = F.aggregate(
        F.lit(list(reversed(range(n_dims * bits)))), code, invert_or_swap
    )
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts, gray_code, lambda acc, shift: acc.bitwiseXOR(rshift(acc, shift))
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    identity: str = "doc_id",
    weight: str | None = None,
    bits: int = 8,
    run_rows: int = 65_536,
) -> DataFrame:
    """Order rows along a Hilbert curve over ``dimensions`` and split them into contiguous shards.

    Dimensions can have any sortable type and are quantised by rank into ``2 ** bits`` levels. Ties
    within a grid cell are broken by a hash of ``identity``, so even a heavily skewed cell is split.
    Shard sizes differ by at most one row. With a ``weight`` column, such as a size in bytes, each
    shard's total weight is instead within one row's weight of the mean.

    Adds ``curve_index``, ``shard``, ``slot`` (consecutive zero-based position within the shard) and
    ``run``. A run is a curve segment of at most about ``run_rows`` rows that is sorted by one task
    and written to one file. Full rows are shuffled only once, by run.

    Null dimension values sort first. Weights that are null or below 1 are treated as 1. Every row
    gets a unique slot, even with a null or duplicate identity; rows with the same cell and identity
    share a run and are ordered arbitrarily. Input columns are preserved unless their names collide
    with the added columns, which replace them. Empty input returns no rows.
    """
    if shards < 1 or run_rows < 1:
        raise ValueError("shards and run_rows must be positive.")
    n_rows, unit_weight = df.count(), F.lit(1)
    coords = [
        _RangeBoundaries.of(df, F.col(name), 1 << bits, unit_weight).entry(F.col(name))[
            "part"
        ]
        for name in dimensions
    ]
    row_weight = (
        unit_weight
        if weight is None
        else F.greatest(F.col(weight).cast("long"), unit_weight)
    )
    key = F.struct(
        hilbert_index(coords, bits).alias("index"), F.xxhash64(identity).alias("tie")
    )

    # Use several runs per shuffle partition to keep tasks balanced.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_runs = min(max(math.ceil(n_rows / run_rows), 4 * n_partitions), _MAX_RUNS)
    runs_per_shard = math.ceil(target_runs / shards)
    keys_df = materialize(df.select(key.alias("key"), row_weight.alias("mass")))
    boundaries = _RangeBoundaries.of(
        keys_df, F.col("key"), shards * runs_per_shard, F.col("mass")
    )

    payload = F.struct(
        *(
            df[f"`{name}`"]
            for name in df.columns
            if name.lower() not in PLACEMENT_COLUMNS
        )
    )
    keyed_df = df.select(payload.alias("row"), key.alias("key"))
    assigned_df = keyed_df.select(
        "*", boundaries.entry(F.col("key")).alias("cut")
    ).selectExpr("row", "key", "cut.part AS run", "cut.rank AS run_start")
    run_row_number = F.row_number().over(Window.partitionBy("run").orderBy("key"))
    ranked_df = assigned_df.withColumn("rank", F.col("run_start") + run_row_number - 1)
    if weight is None:
        shard = F.expr(f"int(rank * {shards}L DIV {n_rows or 1})")
        shard_start = F.expr(f"(shard * {n_rows}L + {shards - 1}) DIV {shards}")
    else:
        shard = F.expr(f"int(run DIV {runs_per_shard})")
        shard_start = F.get(
            _shard_offsets(keys_df, boundaries, shards, runs_per_shard), F.col("shard")
        )
    return ranked_df.withColumn("shard", shard).select(
        "row.*",
        F.col("key.index").alias("curve_index"),
        "run",
        "shard",
        (F.col("rank") - shard_start).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write one file per run to ``path/data`` and per-run min/max statistics to ``path/bounds``."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "run", "slot")
    sorted_df.write.partitionBy("shard", "run").parquet(f"{path}/data")
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{path}/data"
    )
    min_max_exprs = [
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    written_df.groupBy("run").agg(*min_max_exprs).write.parquet(f"{path}/bounds")
    sharded_df.limit(0).write.parquet(f"{path}/schema")


def read_bounding_box(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read rows within the inclusive per-dimension ``bounds``, skipping non-overlapping files."""
    schema = spark.read.parquet(f"{path}/schema").schema
    df = spark.read.schema(schema).parquet(f"{path}/data")
    run_stats = spark.read.parquet(f"{path}/bounds")
    for name, (low, high) in bounds.items():
        run_stats = run_stats.where(
            (F.col(name)["high"] >= low) & (F.col(name)["low"] <= high)
        )
        df = df.where(F.col(name).between(low, high))
    return df.where(
        F.col("run").isin([row.run for row in run_stats.select("run").collect()])
    )


def _before(column: str, window: Window) -> Column:
    return F.sum(column).over(window) - F.col(column)


def _shard_offsets(
    df: DataFrame, boundaries: _RangeBoundaries, shards: int, runs_per_shard: int
) -> Column:
    """Return an array of each shard's starting row offset, with 0 for empty shards."""
    entries = df.sparkSession.range(1).select(F.inline(boundaries.entries))
    offsets = dict(
        entries.groupBy(F.expr(f"part DIV {runs_per_shard}")).min("rank").collect()
    )
    return F.lit([offsets.get(shard, 0) for shard in range(shards)])
