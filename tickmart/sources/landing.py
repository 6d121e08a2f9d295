"""JSON readers and writers for landing zone responses and snapshot exports."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tickmart.functions.clock import utc_date
from tickmart.schemas import COUNT, TIMESTAMP, PRICE_SNAPSHOTS, TEXT, columns
from tickmart.sources.files import get_modification_time, limit_listing_parallelism
from tickmart.sources.inputs import build_file_stream_reader

EXPORT_SCHEMA = columns(
    extracted_at=TIMESTAMP,
    document_no=COUNT,
    coins=IntegerType(),
    first_coin=TEXT,
    last_coin=TEXT,
    raw_json=TEXT,
)

# Spark's default timestamp formats truncate to milliseconds.
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Fail on malformed records, which Spark would otherwise return as rows of nulls.
_READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true", "timeZone": "UTC"}


def land_snapshots(snapshots_df: DataFrame, path: str) -> None:
    """Append snapshots to a landing zone as JSON Lines, partitioned by ``loaded_at`` date."""
    records_df = snapshots_df.select(*PRICE_SNAPSHOTS.schema.names)
    _write_partitioned_json(
        records_df, "landing_date", F.to_date("loaded_at"), path, "append"
    )


def read_landed_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read all snapshots from a landing zone."""
    return _read_partitioned_json(spark, path, PRICE_SNAPSHOTS.schema)


def stream_landed_snapshots(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream snapshots from a landing zone, processing each file once."""
    reader = build_file_stream_reader(spark, PRICE_SNAPSHOTS, files_per_batch)
    return reader.options(**_READ_OPTIONS).json(path)


def read_responses(
    spark: SparkSession, path: str, logical_date: datetime | None = None
) -> DataFrame:
    """Read snapshots from raw response bodies, saved one per file as ``<serial number>.json``.

    The serial number becomes ``snapshot_id`` and the file's modification time ``loaded_at``.
    A zero-byte file produces a snapshot with an empty body.
    """
    options = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}
    non_empty_df = spark.read.text(path, wholetext=True, **options).selectExpr(
        "value",
        "_metadata.file_name AS name",
        "_metadata.file_modification_time AS saved_at",
    )
    responses_df = non_empty_df.unionByName(
        _find_empty_files(spark.read.load(path, "binaryFile", **options))
    )
    file_name = F.col("name")
    snapshot_id = F.regexp_extract(file_name, r"^(\d+)\.json$", 1).try_cast("bigint")
    invalid_name_error = F.raise_error(
        F.concat(F.lit("Expected <serial number>.json, found "), file_name)
    )
    saved_at = F.expr("""TIMESTAMP_NTZ '1970-01-01 00:00:00'
           + INTERVAL '0.000001' SECOND * unix_micros(saved_at)""")
    return responses_df.select(
        F.coalesce(snapshot_id, invalid_name_error).alias("snapshot_id"),
        F.col("value").alias("raw_json"),
        F.lit(logical_date).cast(TIMESTAMP).alias("logical_date"),
        F.lit(None).cast(TIMESTAMP).alias("interval_start"),
        saved_at.alias("loaded_at"),
    )


def write_export(documents_df: DataFrame, path: str) -> None:
    """Write snapshot documents to a new directory, partitioned by UTC price date."""
    _write_partitioned_json(
        documents_df, "price_date", utc_date("extracted_at"), path, "errorifexists"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by :func:`write_export`."""
    return _read_partitioned_json(spark, path, EXPORT_SCHEMA)


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists as scan inputs but produces no rows for."""
    spark = scan_df.sparkSession
    uris_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    files_df = uris_df.withColumn("name", F.substring_index("uri", "/", -1))
    empty_files = files_df.join(
        scan_df.selectExpr("_metadata.file_name AS name"), "name", "anti"
    ).collect()
    rows = [
        ("", file.name, get_modification_time(spark, file.uri)) for file in empty_files
    ]
    return spark.createDataFrame(
        rows, columns(value=TEXT, name=TEXT, saved_at=TIMESTAMP)
    )


def _read_partitioned_json(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).options(**_READ_OPTIONS).json(path)


def _write_partitioned_json(
    df: DataFrame, partition_col: str, date_expr: Column, path: str, mode: str
) -> None:
    partitioned_df = df.withColumn(partition_col, date_expr).hint(
        "rebalance", partition_col
    )
    partitioned_df.write.options(**_WRITE_OPTIONS).partitionBy(partition_col).json(
        path, mode=mode
    )
