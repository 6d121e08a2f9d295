"""Explicit schemas, keys and storage layouts for all tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE = DecimalType(20, 8)
PRICE_SUM = DecimalType(38, 8)
TEXT = StringType()
COUNT = LongType()
REAL = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        key: columns that uniquely identify a row.
        rule: SQL check constraint that every written row must satisfy.
        order: columns by which each file is sorted; a leading ``-`` means descending.
        dated_by: date or timestamp column whose UTC date determines a row's partition.
        folder_days: number of days per partition. Fixed when the table is created.
        ranged: whether each date's files are range-partitioned by ``order``. Sampling the range
            bounds takes an extra pass, so this suits plain scans rather than computed results.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    rule: str = "true"
    order: tuple[str, ...] = ()
    dated_by: str | None = None
    folder_days: int = 1
    ranged: bool = False

    def in_date_folders(self, column: str, days: int | None = None) -> TableSpec:
        """Return a copy partitioned by the date of ``column``, optionally in ``days``-day spans."""
        return replace(self, dated_by=column, folder_days=days or self.folder_days)

    def extended(self, name: str, **types: DataType) -> TableSpec:
        """Return a copy with a new name and any additional columns."""
        schema = StructType(self.schema.fields + columns(**types).fields)
        return replace(self, name=name, schema=schema)


def _not_null_condition(*names: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in names)


# The seven lake tables, plus the rejected records table.

BRONZE = TableSpec(
    "bronze",
    columns(
        snapshot_id=COUNT,
        raw_json=TEXT,
        snapshot_ts=TIMESTAMP,
        time_source=TEXT,
        loaded_at=TIMESTAMP_NTZ,
        logical_date=TIMESTAMP,
        interval_start=TIMESTAMP,
    ),
    key=("snapshot_id",),
    rule=_not_null_condition("snapshot_id", "snapshot_ts", "loaded_at"),
)

_PRICE_HISTORY = dict(
    price_id=COUNT,
    coin=TEXT,
    price_usd=PRICE,
    source=TEXT,
    extracted_at=TIMESTAMP,
    loaded_at=TIMESTAMP,
)

# Rows migrated from a previous store keep their price_id. Rows parsed from a snapshot carry its
# snapshot_id, and rows inserted by a stream carry its stream_id.
SILVER = TableSpec(
    "silver",
    columns(**_PRICE_HISTORY, snapshot_id=COUNT, stream_id=TEXT),
    key=("coin", "extracted_at"),
    rule=_not_null_condition("coin", "source", "extracted_at", "loaded_at")
    + " AND price_usd > 0",
    order=("coin", "-extracted_at"),
)

LATEST = TableSpec(
    "latest",
    columns(coin=TEXT, price_usd=PRICE, extracted_at=TIMESTAMP, updated_at=TIMESTAMP),
    key=("coin",),
    rule=_not_null_condition("coin", "price_usd", "extracted_at", "updated_at"),
)

DAILY = TableSpec(
    "daily",
    columns(
        summary_date=DATE,
        coin=TEXT,
        min_price=PRICE,
        max_price=PRICE,
        avg_price=PRICE,
        volatility=REAL,
        records_count=COUNT,
    ),
    key=("summary_date", "coin"),
    rule=_not_null_condition(
        "summary_date",
        "coin",
        "min_price",
        "max_price",
        "avg_price",
        "volatility",
        "records_count",
    ),
    order=("coin",),
    dated_by="summary_date",
)

CHANGES = TableSpec(
    "changes",
    columns(
        coin=TEXT,
        current_price=PRICE,
        snapshot_time=TIMESTAMP,
        price_24h_ago=PRICE,
        price_7d_ago=PRICE,
        price_30d_ago=PRICE,
        change_24h_pct=REAL,
        change_7d_pct=REAL,
        change_30d_pct=REAL,
        updated_at=TIMESTAMP,
    ),
    key=("coin",),
    rule=_not_null_condition("coin", "current_price", "snapshot_time", "updated_at"),
)

METRICS = TableSpec(
    "metrics",
    columns(
        coin=TEXT,
        avg_price=PRICE,
        min_price=PRICE,
        max_price=PRICE,
        records_count=COUNT,
    ),
    key=("coin",),
)

ANALYTICS = TableSpec(
    "analytics",
    columns(
        coin=TEXT,
        extracted_at=TIMESTAMP,
        price_usd=PRICE,
        daily_return=REAL,
        ma_7=REAL,
        ma_30=REAL,
        volatility_7=REAL,
        volatility_30=REAL,
    ),
    key=("coin", "extracted_at"),
    order=("coin", "extracted_at"),
    dated_by="extracted_at",
)

# Records rejected by the silver loads. The input column is 'snapshots' or 'staged'.
REJECTED_RECORDS = TableSpec(
    "rejects",
    columns(
        load_no=IntegerType(),
        input=TEXT,
        record_id=COUNT,
        coin=TEXT,
        price_time=TIMESTAMP,
        reason=TEXT,
        raw_value=TEXT,
        raw_price=REAL,
    ),
    key=("input", "record_id", "coin"),
)

# Input tables: ``<name>.parquet`` in a data directory.

PRICE_SNAPSHOTS = TableSpec(
    "price_snapshots",
    columns(
        snapshot_id=COUNT,
        raw_json=TEXT,
        logical_date=TIMESTAMP,
        interval_start=TIMESTAMP,
        loaded_at=TIMESTAMP_NTZ,
    ),
    key=("snapshot_id",),
)
# Snapshot timestamps set by the scheduler. The first non-null value is the price timestamp.
RUN_TIME_COLUMNS = ("logical_date", "interval_start")

STAGED_PRICES = TableSpec(
    "staged_prices",
    columns(
        row_id=COUNT,
        coin=TEXT,
        price=REAL,
        extracted_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    key=SILVER.key,
)
SILVER_PRICES = TableSpec("silver_prices", columns(**_PRICE_HISTORY), key=SILVER.key)
STORED_LATEST = LATEST.extended("stored_latest")
STORED_DAILY = DAILY.extended("stored_daily")
STORED_CHANGES = CHANGES.extended("stored_changes")
COIN_WATCHLIST = TableSpec(
    "coin_watchlist", columns(coin=TEXT, added_at=TIMESTAMP, removed_at=TIMESTAMP)
)

# Flattened entries before validation, and quarantine tables for records that fail it.

SNAPSHOT_ENTRIES = TableSpec(
    "entries",
    columns(snapshot_id=COUNT, coin=TEXT, price=REAL, snapshot_ts=TIMESTAMP),
    key=("snapshot_id", "coin"),
)
STAGED_QUARANTINE = replace(
    STAGED_PRICES.extended(
        "staged_quarantine", price_time=TIMESTAMP, reason=TEXT, deliveries=COUNT
    ),
    key=("row_id",),
)
SNAPSHOT_QUARANTINE = TableSpec(
    "snapshot_quarantine",
    columns(
        snapshot_id=COUNT, coin=TEXT, snapshot_ts=TIMESTAMP, reason=TEXT, raw_value=TEXT
    ),
)
