"""Sparse unit vectors over a bounded set of axes, such as calendar dates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tickmart.operators.batches import (
    Columns,
    to_list_array,
    map_batches,
    result_schema,
)
from tickmart.operators.lookup import LookupTable
from tickmart.schemas import COUNT, REAL, columns
from tickmart.sources.workspace import materialize

MATRIX_ROWS = columns(row=COUNT, values=ArrayType(REAL))
FINGERPRINT = ["_fingerprint_high", "_fingerprint_low"]


@dataclass(frozen=True)
class Vectors:
    """Materialized vectors (``id``, ``axes``, ``weights``), with their count and distinct axes."""

    rows: DataFrame
    count: int
    axes: np.ndarray

    @classmethod
    def centred(
        cls,
        points_df: DataFrame,
        key_col: str,
        axis_col: str,
        value_col: str,
        least: int,
    ) -> Vectors:
        """Build a vector for each key with ``least`` or more points and non-constant values.

        Values are mean-centred and L2-normalised. Missing axes are implicitly 0.
        """
        weights = F.expr("transform(points, point -> (point.value - mean) / length)")
        vectors_df = materialize(
            points_df.select(
                F.col(key_col).alias("id"), axis_col, F.col(value_col).alias("value")
            )
            .groupBy("id")
            .agg(
                F.sort_array(F.collect_list(F.struct(axis_col, "value"))).alias(
                    "points"
                ),
                F.avg("value").alias("mean"),
                F.expr("sqrt(var_pop(value) * count(*)) AS length"),
                F.expr(f"count(*) >= {least} AND min(value) < max(value) AS usable"),
            )
            .where("usable")
            .select(
                "id", F.col("points")[axis_col].alias("axes"), weights.alias("weights")
            )
        )
        count, axes = (
            vectors_df.select(F.posexplode("axes").alias("place", "axis"))
            .selectExpr("count_if(place = 0)", "collect_set(axis)")
            .first()
        )
        return cls(vectors_df, count, np.sort(axes))

    @property
    def id_type(self) -> DataType:
        return self.rows.schema["id"].dataType

    def without_copies(self) -> tuple[Vectors, DataFrame]:
        """Deduplicate vectors by fingerprint, keeping the lowest id.

        Also return edges from each duplicate (``node``) to the retained vector (``parent``).
        """
        fingerprinted_df = with_fingerprint(self.rows)
        groups_df = fingerprinted_df.groupBy(*FINGERPRINT).agg(
            F.min("id").alias("parent"), F.expr("count(*) - 1 AS copies")
        )
        parent_lookup = LookupTable(
            groups_df.where("copies > 0"), FINGERPRINT, copies=F.sum("copies")
        )
        if not parent_lookup.measured["copies"]:
            return self, self.rows.selectExpr("id AS node", "id AS parent").limit(0)
        joined_df = parent_lookup.attach(fingerprinted_df, "left")
        distinct_df = joined_df.where("id = coalesce(parent, id)").select(
            *self.rows.columns
        )
        duplicate_edges_df = joined_df.where("id != parent").selectExpr(
            "id AS node", "parent"
        )
        return (
            replace(
                self,
                rows=distinct_df,
                count=self.count - parent_lookup.measured["copies"],
            ),
            duplicate_edges_df,
        )

    def project_on_main_direction(self) -> DataFrame:
        """Return each vector's ``size`` (axis count) and first principal component ``loading``.

        Tasks accumulate the axes-by-axes Gram matrix, whose size is independent of the vector
        count. The sign of its leading eigenvector is chosen so the loadings sum to at least 0.
        """
        axes = self.axes
        component = np.zeros(len(axes))

        def accumulate_gram_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            sums = np.zeros((len(axes) + 1, len(axes)))
            for batch in batches:
                matrix = to_matrix(batch, axes)
                sums[:-1] += matrix.T @ matrix
                sums[-1] += matrix.sum(axis=0)
            yield {"row": np.arange(len(sums)), "values": to_list_array(sums)}

        if self.count:
            partials_df = map_batches(self.rows, accumulate_gram_matrix, MATRIX_ROWS)
            sums = sum_matrices(partials_df, (len(axes) + 1, len(axes)))
            component = np.linalg.eigh(sums[:-1]).eigenvectors[:, -1]
            component = component if component @ sums[-1] >= 0 else -component

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "id": batch["id"],
                    "size": pc.list_value_length(batch["axes"]),
                    "loading": (to_matrix(batch, axes) @ component).clip(-1, 1),
                }

        schema = result_schema(self.rows, ["id"], size=COUNT, loading=REAL)
        return map_batches(self.rows, project, schema)


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit ``FINGERPRINT`` of each vector, with weights truncated to eight decimals."""
    truncated_weights = F.expr("transform(weights, weight -> bigint(weight * 1E8))")
    hash_cols = {
        name: F.xxhash64(F.lit(name), "axes", truncated_weights) for name in FINGERPRINT
    }
    return df.withColumns(hash_cols)


def to_matrix(
    batch: pa.RecordBatch, axes: np.ndarray, absent: float = 0.0
) -> np.ndarray:
    """Convert a batch of sparse vectors to a dense matrix with one row per vector."""
    matrix = np.full((batch.num_rows, len(axes)), absent)
    row_idx = np.repeat(
        np.arange(batch.num_rows), pc.list_value_length(batch["axes"]).to_numpy()
    )
    col_idx = np.searchsorted(axes, batch["axes"].flatten().to_numpy())
    matrix[row_idx, col_idx] = batch["weights"].flatten().to_numpy()
    return matrix


def pack_vectors(batch: pa.RecordBatch, axes: np.ndarray) -> pa.Array:
    """Serialise each vector to bytes in dense form, with NaN for missing axes.

    Spark transfers binary values several times faster than arrays, which matters when vectors
    are replicated.
    """
    matrix = to_matrix(batch, axes, absent=np.nan)
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpack_vectors(packed: pa.Array) -> np.ndarray:
    """Deserialise the output of :func:`pack_vectors` into a dense matrix."""
    return np.frombuffer(b"".join(packed.to_pylist())).reshape(len(packed), -1)


def sum_matrices(partials_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task ``MATRIX_ROWS`` on the cluster and collect only the fixed-size result."""
    entries = (
        partials_df.select("row", F.posexplode("values").alias("column", "value"))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return total
