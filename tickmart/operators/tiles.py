"""Bringing the vectors of one cell together, with a crowded cell spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickmart.operators.batches import Columns, GroupedBatch, map_groups, to_numpy
from tickmart.operators.hot_keys import (
    SALT_BUCKETS,
    HotKeys,
    explode_salts,
    deterministic_salt,
)
from tickmart.session import TILE_VECTORS

Rows = TypeVar("Rows", np.ndarray, pa.RecordBatch)

# Rows per matrix multiplication, to bound task memory.
_CHUNK_ROWS = 256


@dataclass(frozen=True)
class TilePair:
    """Two tiles of a cell, or one tile paired with itself, with rows sorted by ``id``.

    Attributes:
        packed: each row's vector or signature, as bytes.
        resident: true for rows in their primary cell, false for replicas from other cells.
        tiles: the row indices of each tile.
    """

    ids: pa.Array
    packed: pa.Array
    resident: np.ndarray
    tiles: list[np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> TilePair:
        tile_ids = sorted({batch["first"][0].as_py(), batch["second"][0].as_py()})
        tiles = [
            np.flatnonzero(to_numpy(batch["tile"]) == tile_id) for tile_id in tile_ids
        ]
        return cls(batch["id"], batch["packed"], to_numpy(batch["resident"]), tiles)

    def residents(self, tile: np.ndarray) -> np.ndarray:
        return tile[self.resident[tile]]

    def visitors(self, tile: np.ndarray) -> np.ndarray:
        return tile[~self.resident[tile]]


def map_tile_pairs(
    members_df: DataFrame,
    compare: Callable[[TilePair], Iterable[Columns]],
    schema: StructType,
) -> DataFrame:
    """Apply ``compare`` to every tile pair in each ``cell``, covering all pairs of its rows.

    The input also needs ``id``, ``packed`` and ``resident`` columns. The number of tiles in a
    cell scales with its row count.
    """
    hot_cells = HotKeys.find(
        members_df, ["cell"], TILE_VECTORS.of(members_df.sparkSession)
    )
    with_buckets_df = (
        hot_cells.attach(members_df)
        if hot_cells
        else members_df.withColumn(SALT_BUCKETS, F.lit(1))
    )
    replicated_df = (
        with_buckets_df.withColumns(
            {
                "tile": deterministic_salt(SALT_BUCKETS, "id"),
                "other": explode_salts(SALT_BUCKETS),
            }
        )
        .withColumns(
            {"first": F.least("tile", "other"), "second": F.greatest("tile", "other")}
        )
        .drop("other", SALT_BUCKETS)
    )

    def compare_tile_pairs(groups: GroupedBatch) -> Iterator[Columns]:
        for batch in groups.each():
            yield from compare(TilePair.of(batch))

    return map_groups(
        replicated_df, ["cell", "first", "second"], ["id"], compare_tile_pairs, schema
    )


def iter_row_chunks(rows: Rows) -> Iterator[Rows]:
    """Iterate over row chunks small enough to multiply by a whole tile."""
    return (
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    )
