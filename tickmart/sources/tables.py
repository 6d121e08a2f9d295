"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so writes never modify existing files. Each write goes to a
new folder and then commits a small version file listing the folders that make up the table::

    <table>/data/<write id>/[date=2024-06-30/]part-*.parquet
    <table>/versions/0000000007.json

A job that fails before the commit leaves the table unchanged. Nothing is ever deleted, so
readers of an older version are safe too. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.clock import utc_date
from tickmart.operators.date_tiles import TILE, DateTiles, count_rows_by_span
from tickmart.operators.hot_keys import HotKeys
from tickmart.operators.key_filter import KeyBloomFilter
from tickmart.operators.merge import upsert
from tickmart.schemas import DATE, TableSpec
from tickmart.session import TILE_ROWS, configured
from tickmart.sources.files import HadoopFolder, limit_listing_parallelism
from tickmart.sources.workspace import materialize_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

# Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Partitions averaging fewer rows per file than this are compacted when they are rewritten.
_SMALL_FILE_ROWS = 4_096

_DATE_PARTITION_COLUMN = "date"
_SEED_FOLDER = "seed"


class RowCountMismatchError(ValueError):
    """The written row count differs from the expected count. The table is left unchanged."""


class Batch(NamedTuple):
    """Identifies a streaming micro-batch, so that table writes are idempotent on replay."""

    stream: str
    number: int


class GroupedAggregation(NamedTuple):
    """A deferred aggregation: ``summarise`` applied to ``rows`` grouped by a table's key."""

    rows: DataFrame
    summarise: Callable[[GroupedData], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. The folder name ``seed`` refers to the ``seed`` path."""

    number: int
    folders: list[str]
    seed: str | None
    batches: dict[str, int] = field(default_factory=dict)

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch, or a later one from its stream, is already committed."""
        return batch is not None and self.batches.get(batch.stream, -1) >= batch.number


class Table:
    """A versioned table at ``<root>/<spec.name>``. Writes return the number of rows written."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._versions = HadoopFolder(spark, f"{self.path}/versions")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        spec: TableSpec,
        root: str | None = None,
        seed: str | None = None,
    ) -> Table:
        """Open or create the table under ``root``, which defaults to a new scratch path."""
        return cls(spark, root or new_scratch_path(spark, spec.name), spec).create(seed)

    def beside(self, spec: TableSpec) -> Table:
        """Return another table under the same root."""
        return Table(self.spark, self.root, spec)

    def create(self, seed: str | None = None) -> Table:
        """Create the table if it does not exist, either empty or from the Parquet data at ``seed``.

        A seeded table is a shallow clone: it reads the seed files in place and never modifies them.
        """
        if not self.exists():
            seed = seed and HadoopFolder(self.spark, seed).resolve()
            self._record(TableVersion(1, [_SEED_FOLDER] if seed else [], seed))
        return self

    def exists(self) -> bool:
        return self._versions.last_name("*.json") is not None

    def version(self) -> TableVersion:
        """Load the latest table version and validate its schema and partitioning against the spec."""
        file_name = self._versions.last_name("*.json")
        if file_name is None:
            raise FileNotFoundError(f"No table has been created at {self.path}.")
        manifest = json.loads(self._versions.read_text(file_name))
        if manifest.pop("schema") != self.spec.schema.simpleString():
            raise ValueError(
                f"{self.path} was created with other columns than those declared."
            )
        if manifest.pop("folder_days") != self.spec.folder_days:
            raise ValueError(
                f"{self.path} was created with another number of dates per folder."
            )
        return TableVersion(**manifest)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, prune date partitions that cover none of them."""
        version = self.version()
        return self._scan(version, self._folders_for(version, dates))

    def read_located(self) -> DataFrame:
        """Read the table with each row's partition date as ``folder_date``, null if unpartitioned."""
        path = F.col("_metadata.file_path") if self.has_files() else F.lit("")
        partition_value = F.regexp_extract(
            path, f"/{_DATE_PARTITION_COLUMN}=([^/]+)/[^/]*$", 1
        )
        return self.read().withColumn("folder_date", partition_value.try_cast(DATE))

    def read_added(self, since: TableVersion | None = None) -> DataFrame:
        """Read current rows written after version ``since``, or by default all but the seed files."""
        version = self.version()
        excluded_folders = set(since.folders if since else [_SEED_FOLDER])
        return self._scan(
            version, [name for name in version.folders if name not in excluded_folders]
        )

    def has_files(self) -> bool:
        return bool(self.version().folders)

    def dates(self) -> list[date]:
        """Return the start date of each date partition, in ascending order."""
        return sorted(
            {
                day
                for name in self.version().folders
                if (day := _parse_partition_date(name))
            }
        )

    def unused_folders(self) -> list[str]:
        """List folders outside the current version: superseded, failed or in-progress writes."""
        table_folder = HadoopFolder(self.spark, self.path)
        current_folders = set(self.version().folders)
        partition_parents = {
            name.rpartition("/")[0]
            for name in current_folders
            if _parse_partition_date(name)
        }
        all_folders = {
            f"data/{name}" for name in table_folder.names("data/*")
        } - partition_parents
        for parent in partition_parents:
            all_folders |= {
                f"{parent}/{name}"
                for name in table_folder.names(f"{parent}/{_DATE_PARTITION_COLUMN}=*")
            }
        return [f"{self.path}/{name}" for name in sorted(all_folders - current_folders)]

    def append(self, rows: DataFrame, batch: Batch | None = None) -> int:
        """Append rows without rewriting existing data."""
        version = self.version()
        if version.has_taken(batch):
            return 0
        return self._exchange(version, [], rows, batch, skip_empty=batch is None)

    def replace(
        self,
        rows: DataFrame,
        skip_empty: bool = False,
        expected_rows: int | None = None,
        dealt: bool = False,
    ) -> int:
        """Overwrite the table. With ``skip_empty``, an empty input leaves it unchanged.

        Set ``dealt`` if ``rows`` is already partitioned by date, to skip the rebalance shuffle.
        """
        version = self.version()
        folders = version.folders
        return self._exchange(
            version, folders, rows, None, skip_empty, expected_rows, dealt
        )

    def upsert(
        self,
        rows: DataFrame | GroupedAggregation,
        batch: Batch | None = None,
        when_matched: Mapping[str, Column] | None = None,
    ) -> int:
        """Upsert rows by key. In a fully partitioned table, only affected partitions are rewritten.

        Unmatched rows in those partitions are copied without a shuffle, unless the files have
        become small enough to need compaction.
        """
        version, key = self.version(), self.spec.key
        if version.has_taken(batch):
            return 0
        if isinstance(rows, GroupedAggregation):
            return self._upsert_summaries(rows, batch, when_matched)
        if not self._is_all_dated(version):
            merged_df = upsert(
                self._scan(version, version.folders), rows, key, when_matched
            )
            return self._exchange(version, version.folders, merged_df, batch)

        rows, metrics = materialize_with_metrics(
            rows, dates=F.collect_set(self._folder_date()), count=F.count("*")
        )
        folders = self._folders_for(version, metrics["dates"])
        target_df = self._scan(version, folders)
        if not folders or target_df.count() < _SMALL_FILE_ROWS * len(
            target_df.inputFiles()
        ):
            return self._exchange(
                version, folders, upsert(target_df, rows, key, when_matched), batch
            )
        bloom_filter = KeyBloomFilter(rows, key, metrics["count"])
        merged_df = self._merged_in_tiles(
            bloom_filter.likely(target_df), rows, when_matched=when_matched
        )
        output_df = bloom_filter.ruled_out(target_df).unionByName(merged_df)
        return self._exchange(version, folders, output_df, batch, dealt=True)

    def _upsert_summaries(
        self,
        aggregation: GroupedAggregation,
        batch: Batch | None,
        when_matched: Mapping[str, Column] | None,
    ) -> int:
        """Aggregate rows in the same tasks that merge and write the results.

        The aggregation, merge and partitioned write share one shuffle. If a hot key has too many
        rows for one task, fall back to a regular ``groupBy`` with map-side partial aggregation.
        """
        version, key = self.version(), self.spec.key
        rows, aggregate = aggregation
        if self.spec.dated_by not in key or HotKeys.find(
            rows, key, TILE_ROWS.of(self.spark)
        ):
            return self.upsert(aggregate(rows.groupBy(*key)), batch, when_matched)
        folders = version.folders
        if self._is_all_dated(version):
            dates = rows.agg(F.collect_set(self._folder_date())).first()[0]
            folders = self._folders_for(version, dates)
        merged_df = self._merged_in_tiles(
            self._scan(version, folders), rows, aggregate, when_matched
        )
        return self._exchange(version, folders, merged_df, batch, dealt=True)

    def rewrite(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> int:
        """Rewrite the partitions covering ``dates`` by applying ``transform`` to their rows."""
        version = self.version()
        if version.has_taken(batch):
            return 0
        folders = self._folders_for(version, dates)
        return self._exchange(
            version, folders, transform(self._scan(version, folders)), batch
        )

    def correct(self, rows: DataFrame) -> int:
        """Upsert a small set of rows, rewriting only the folders that contain their keys."""
        version, key = self.version(), list(self.spec.key)
        matched_paths = (
            self._scan(version, version.folders)
            .select(
                *key,
                F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"),
            )
            .join(rows, key, "semi")
            .agg(F.collect_set("folder"))
            .first()[0]
        )
        folders = sorted(
            {
                next(filter(path.endswith, version.folders), _SEED_FOLDER)
                for path in matched_paths
            }
        )
        return self._exchange(
            version, folders, upsert(self._scan(version, folders), rows, key)
        )

    def compact(self) -> int:
        """Compact unpartitioned data into date partitions. Unaffected partitions are not rewritten.

        The new folders are committed only if their row count matches that of those they replace.
        """
        version = self.version()
        folders = [
            name for name in version.folders if _parse_partition_date(name) is None
        ]
        if not folders:
            return 0
        if len(folders) < len(version.folders):
            dates = (
                self._scan(version, folders)
                .agg(F.collect_set(self._folder_date()))
                .first()[0]
            )
            folders = self._folders_for(version, dates)
        rows = self._scan(version, folders)
        return self._exchange(version, folders, rows, expected_rows=rows.count())

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).to(self.spec.schema)
        paths = [
            version.seed if name == _SEED_FOLDER else f"{self.path}/{name}"
            for name in folders
        ]
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.spec.schema).parquet(*paths)

    def _is_all_dated(self, version: TableVersion) -> bool:
        return bool(self.spec.dated_by and version.folders) and all(
            map(_parse_partition_date, version.folders)
        )

    def _merged_in_tiles(
        self,
        target_df: DataFrame,
        rows: DataFrame,
        aggregate: Callable[[GroupedData], DataFrame] | None = None,
        when_matched: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` or their aggregates, co-partitioned by date tile for the write."""
        key = self.spec.key
        day = F.unix_date(self._folder_date())
        tiles = DateTiles.of(
            rows.sparkSession,
            count_rows_by_span(rows, day) + count_rows_by_span(target_df, day),
        )
        if aggregate:
            sort_cols = sorted(key, key=lambda name: name == self.spec.dated_by)
            rows = aggregate(tiles.deal(rows, day, key, sort_cols).groupBy(*key, TILE))
        else:
            rows = tiles.deal(rows, day, key)
        return upsert(
            tiles.deal(target_df, day, key), rows, [*key, TILE], when_matched
        ).drop(TILE)

    def _folders_for(
        self, version: TableVersion, dates: Collection[date] | None
    ) -> list[str]:
        if dates is None:
            return version.folders
        candidate_starts = {
            day.toordinal() - offset
            for day in dates
            for offset in range(self.spec.folder_days)
        }
        return [
            name
            for name in version.folders
            if (start := _parse_partition_date(name)) is None
            or start.toordinal() in candidate_starts
        ]

    def _folder_date(self) -> Column:
        date_col = self.spec.dated_by
        day = F.unix_date(
            date_col
            if self.spec.schema[date_col].dataType == DATE
            else utc_date(date_col)
        )
        return F.date_from_unix_date(day - F.pmod(day, F.lit(self.spec.folder_days)))

    def _exchange(
        self,
        version: TableVersion,
        removed_folders: Collection[str],
        rows: DataFrame,
        batch: Batch | None = None,
        skip_empty: bool = False,
        expected_rows: int | None = None,
        dealt: bool = False,
    ) -> int:
        """Write ``rows``, then commit a new version in which they replace ``removed_folders``."""
        added_folders, row_count = self._write(rows, dealt)
        if expected_rows not in (None, row_count):
            raise RowCountMismatchError(
                f"{self.spec.name}: wrote {row_count} rows, expected {expected_rows}"
            )
        if row_count or not skip_empty:
            folders = sorted(
                set(version.folders).difference(removed_folders).union(added_folders)
            )
            batches = version.batches | ({batch.stream: batch.number} if batch else {})
            self._record(
                TableVersion(version.number + 1, folders, version.seed, batches)
            )
        log.info("%s: wrote %d rows", self.spec.name, row_count)
        return row_count

    def _write(self, rows: DataFrame, dealt: bool) -> tuple[list[str], int]:
        """Write rows to a new folder and return the non-empty output folders and the row count."""
        spec = self.spec
        folder = f"data/{uuid.uuid4().hex}"
        rows = self._checked(rows)
        path = f"{self.path}/{folder}"
        sort_cols = [
            F.desc(name[1:]) if name.startswith("-") else name for name in spec.order
        ]
        partition_cols = [_DATE_PARTITION_COLUMN] if spec.dated_by else []
        if partition_cols:
            rows = rows.withColumn(_DATE_PARTITION_COLUMN, self._folder_date())
            # Both strategies split large partitions across tasks and write small ones as one file.
            if spec.ranged:
                rows = rows.repartitionByRange(_DATE_PARTITION_COLUMN, *sort_cols)
            elif not dealt:
                rows = rows.hint("rebalance", _DATE_PARTITION_COLUMN)
        if sort_cols:
            rows = rows.sortWithinPartitions(*partition_cols, *sort_cols)
        observation = Observation()
        with configured(rows.sparkSession, WRITE_SETTINGS):
            observed_df = rows.observe(observation, F.count("*").alias("rows"))
            observed_df.write.parquet(
                path, partitionBy=partition_cols or None, compression="zstd"
            )

        row_count = observation.get["rows"]
        if partition_cols:
            partition_folders = HadoopFolder(self.spark, path).names(
                f"{_DATE_PARTITION_COLUMN}=*"
            )
            return [f"{folder}/{name}" for name in partition_folders], row_count
        return [folder] if row_count else [], row_count

    def _checked(self, rows: DataFrame) -> DataFrame:
        """Enforce the schema and check constraint. A violating row fails the job when evaluated."""
        spec = self.spec
        first_col = self.spec.schema.names[0]
        constraint_error = F.raise_error(
            f"{spec.name}: a row breaks the rule {spec.rule}"
        )
        validated_col = F.when(F.expr(spec.rule), F.col(first_col)).otherwise(
            constraint_error
        )
        return (
            rows.select(*spec.schema.names)
            .to(spec.schema)
            .withColumn(first_col, validated_col)
        )

    def _record(self, version: TableVersion) -> None:
        layout = {
            "schema": self.spec.schema.simpleString(),
            "folder_days": self.spec.folder_days,
        }
        manifest = asdict(version) | layout
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(manifest, indent=1)
        )


def _parse_partition_date(folder: str) -> date | None:
    """Return a partition's start date, or ``None`` for an unpartitioned folder."""
    _, _, partition_value = folder.partition(f"/{_DATE_PARTITION_COLUMN}=")
    return date.fromisoformat(partition_value) if partition_value else None
