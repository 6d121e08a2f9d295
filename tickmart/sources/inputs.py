"""Input tables: one Parquet file or folder per table in a data directory.

For read-only access, a lake can be used in place of a data directory. Its silver table then
provides the price history, its marts the stored marts, and its bronze table the snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickmart import schemas
from tickmart.schemas import PRICE_SNAPSHOTS, SILVER_PRICES, TableSpec
from tickmart.sources.tables import Table

# Maps each input table to the lake table that holds the same rows.
LAKE_TABLE_BY_INPUT = {
    PRICE_SNAPSHOTS: schemas.BRONZE,
    SILVER_PRICES: schemas.SILVER,
    schemas.STORED_LATEST: schemas.LATEST,
    schemas.STORED_DAILY: schemas.DAILY,
    schemas.STORED_CHANGES: schemas.CHANGES,
}


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def seed_paths(data_dir: str, *input_specs: TableSpec) -> dict[str, str]:
    """Map lake table names to the paths of the input tables that seed them."""
    return {
        LAKE_TABLE_BY_INPUT[spec].name: input_path(data_dir, spec)
        for spec in input_specs
    }


def open_seeded_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, root: str | None
) -> Table:
    """Open a writable table under ``root``, seeding it from an input table if it is new."""
    return Table.open(
        spark, LAKE_TABLE_BY_INPUT[spec], root, seed=input_path(data_dir, spec)
    )


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema from a data directory or a lake."""
    if (
        spec in LAKE_TABLE_BY_INPUT
        and (table := Table(spark, data_dir, LAKE_TABLE_BY_INPUT[spec])).exists()
    ):
        df = (
            _bronze_to_snapshots(table.read())
            if spec == PRICE_SNAPSHOTS
            else table.read()
        )
        return df.select(*spec.schema.names)
    return spark.read.schema(spec.schema).parquet(input_path(data_dir, spec))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated price history."""
    return read_input(spark, data_dir, SILVER_PRICES)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw snapshots, repartitioned as needed for parallel parsing."""
    return repartition_snapshots(read_input(spark, data_dir, PRICE_SNAPSHOTS))


def repartition_snapshots(df: DataFrame) -> DataFrame:
    """Repartition snapshots across all cores if there are fewer partitions than cores.

    JSON compresses well and is slow to parse, so even a small file can be expensive to process.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, "snapshot_id")
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def stream_input(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # The file source requires a directory or a glob. The braces make a single file a valid glob.
    pattern = f"{data_dir}/{{{spec.name}.parquet}}"
    return build_file_stream_reader(spark, spec, files_per_batch).parquet(pattern)


def build_file_stream_reader(
    spark: SparkSession, spec: TableSpec, files_per_batch: int
) -> DataStreamReader:
    """Build a reader for files of any age. By default Spark skips those a week older than the newest."""
    reader = spark.readStream.schema(spec.schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def _bronze_to_snapshots(bronze_df: DataFrame) -> DataFrame:
    """Null out the scheduler timestamps on rows whose snapshot time came from ``loaded_at``."""
    uses_run_time = F.col("time_source") != "loaded_at"
    return bronze_df.withColumns(
        {name: F.when(uses_run_time, F.col(name)) for name in schemas.RUN_TIME_COLUMNS}
    )
