"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickmart import schemas, session
from tickmart.schemas import TableSpec

START = datetime(2024, 3, 1, tzinfo=UTC)
MICRO = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
RUN_INTERVAL = 12 * HOUR
TICK = Decimal("0.00000001")

# Force large-scale query plans on small data, in a non-UTC session. Series are split into tiny
# chunks, hot keys are salted, tiles are small and lookup tables are never broadcast.
LARGE_SCALE_CONF = {
    session.ROWS_PER_CHUNK.key: 60,
    session.BROADCAST_THRESHOLD_BYTES.key: 0,
    session.TILE_VECTORS.key: 8,
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

INPUT_SPECS = (
    schemas.PRICE_SNAPSHOTS,
    schemas.STAGED_PRICES,
    schemas.SILVER_PRICES,
    schemas.STORED_LATEST,
    schemas.STORED_DAILY,
    schemas.STORED_CHANGES,
    schemas.COIN_WATCHLIST,
)


def price(value: float | str | Decimal) -> Decimal:
    return Decimal(str(value)).quantize(TICK)


def build_silver_rows(quotes: Iterable[tuple]) -> list[tuple]:
    """Build silver rows from ``(coin, time, price)`` tuples with an optional trailing load time."""
    return [
        (
            row_id,
            coin,
            price(value),
            "archive_import",
            extracted_at,
            *(loaded_at or [extracted_at]),
        )
        for row_id, (coin, extracted_at, value, *loaded_at) in enumerate(quotes)
    ]


def build_scheduled_quotes(
    coin: str, values: Iterable, start: datetime = START, step: timedelta = RUN_INTERVAL
) -> list:
    return [(coin, start + index * step, value) for index, value in enumerate(values)]


def build_snapshot(
    snapshot_id: int, body: str | None, run_time: datetime = START
) -> tuple:
    """Build a snapshot row for the run at ``run_time``, landing at the end of its interval."""
    return (
        snapshot_id,
        body,
        run_time,
        run_time,
        (run_time + RUN_INTERVAL).replace(tzinfo=None),
    )


def to_arrow(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(spec.schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(spec, rows), spec.schema)


def create_prices_df(spark: SparkSession, quotes: Iterable[tuple]) -> DataFrame:
    return create_df(spark, schemas.SILVER_PRICES, build_silver_rows(quotes))


def write_input_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Tables not passed in are written empty."""
    data_dir.mkdir(exist_ok=True)
    for spec in INPUT_SPECS:
        table = to_arrow(spec, tables.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timezone-aware timestamps in UTC."""
    table = _sorted((df.select(*columns) if columns else df).toArrow())
    return [tuple(row.values()) for row in table.to_pylist()]


def read_price_history(data_dir: str) -> pd.DataFrame:
    """Read silver prices sorted by coin and time, adding a float ``price`` column."""
    prices = pd.read_parquet(f"{data_dir}/silver_prices.parquet")
    ordered = prices.sort_values(["coin", "extracted_at"], ignore_index=True)
    return ordered.assign(price=ordered.price_usd.astype(float))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_SPECS:
            conn.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(spec.name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        _sorted(table if isinstance(table, pa.Table) else table.toArrow())
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-15, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatched_rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: {mismatched_rows[0]}, expected {mismatched_rows[1]}"
            )


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
