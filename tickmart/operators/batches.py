"""Apply NumPy functions to sorted groups of bounded size, many groups per call.

``applyInPandas`` calls Python once per group, and that overhead dominates when most groups have
a few hundred rows. Here each call receives an entire Arrow batch of complete groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

import tickmart

# Pickle the package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(tickmart)

Columns = Mapping[str, Any]


@dataclass(frozen=True)
class GroupedBatch:
    """An Arrow batch of complete, contiguous groups. ``starts`` holds each group's row offset."""

    batch: pa.RecordBatch
    starts: np.ndarray

    def __getitem__(self, name: str) -> np.ndarray:
        return to_numpy(self.batch[name])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=self.batch.num_rows)

    @property
    def lasts(self) -> np.ndarray:
        """The index of the last row of each group."""
        return self.starts + self.sizes - 1

    def per_row(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for all of its rows."""
        return np.repeat(group_values, self.sizes, axis=0)

    def take(self, names: Iterable[str], rows: np.ndarray) -> dict[str, pa.Array]:
        """Return the named columns at the given row indices, preserving their Arrow types."""
        return {name: self.batch[name].take(rows) for name in names}

    def each(self) -> Iterator[pa.RecordBatch]:
        """Iterate over the groups, one record batch per group."""
        return map(self.batch.slice, self.starts, self.sizes)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[GroupedBatch], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Group by ``keys``, sort each group by ``order_by`` and apply ``func`` to batches of groups.

    Each group is held in memory, so ``keys`` must identify a slice or tile of bounded size.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, keys):
            yield from func(GroupedBatch(batch, _group_starts(batch, keys)))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def result_schema(
    rows: DataFrame, kept: Iterable[str], /, **new_columns: DataType
) -> StructType:
    """Build a schema from the ``kept`` columns of ``rows``, followed by ``new_columns``."""
    types = {name: rows.schema[name].dataType for name in kept} | new_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Decimals become floats and null floats become NaN."""
    if not pa.types.is_decimal(column.type):
        return column.to_numpy(zero_copy_only=False)
    # Arrow's cast multiplies by a rounded power of ten. Divide instead to match Spark's result.
    unscaled = column.view(pa.decimal128(column.type.precision, 0)).cast(pa.float64())
    return to_numpy(unscaled) / 10**column.type.scale


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(batch.num_rows, bool)
    is_start[0] = True
    for name in keys:
        is_start[1:] |= to_numpy(pc.not_equal(batch[name][1:], batch[name][:-1]))
    return np.flatnonzero(is_start)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = _group_starts(batch, keys)[-1]
        head = batch[:last_start]
        tail = batch[last_start:]
        continues_group = pending and pending[0][:1].select(keys).equals(
            tail[:1].select(keys)
        )
        if not continues_group and (pending or len(head)):
            yield pa.concat_batches([*pending, head])
            pending = []
        pending.append(tail)
    if pending:
        yield pa.concat_batches(pending)
