"""Bronze layer: raw API responses, each with the effective timestamp of its prices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import ntz_to_utc
from tickmart.operators.lookup import LookupTable
from tickmart.schemas import RUN_TIME_COLUMNS, TIMESTAMP_NTZ
from tickmart.sources.tables import Batch, Table

log = logging.getLogger(__name__)

_ID = "snapshot_id"


def to_bronze_rows(snapshots: DataFrame, wall_clock: bool = False) -> DataFrame:
    """Convert snapshots to bronze rows.

    ``snapshot_ts`` is the run's logical date, falling back to its interval start and then the
    landing time. A retry keeps its logical date, so it produces the same silver keys. With
    ``wall_clock``, as in a run without a scheduler, the landing time is always used.
    """
    schedule_cols = () if wall_clock else RUN_TIME_COLUMNS
    time_sources = [F.when(F.isnotnull(name), name) for name in schedule_cols]
    return snapshots.select(
        "snapshot_id",
        "raw_json",
        F.coalesce(*schedule_cols, ntz_to_utc("loaded_at")).alias("snapshot_ts"),
        F.coalesce(*time_sources, F.lit("loaded_at")).alias("time_source"),
        "loaded_at",
        *RUN_TIME_COLUMNS,
    )


def split_by_landing_time(
    snapshots: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into those that landed before ``cutoff`` (naive UTC) and the rest."""
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast(TIMESTAMP_NTZ)
    return snapshots.where(is_before_cutoff), snapshots.where(~is_before_cutoff)


def append(bronze: Table, df: DataFrame, batch: Batch | None = None) -> DataFrame:
    """Append rows with a new ``snapshot_id`` and return the stored rows for all input IDs.

    A replayed snapshot therefore keeps its original timestamp. Duplicates are detected from the
    IDs alone, so payloads are shuffled only when duplicates exist.
    """
    ids = LookupTable(
        df.groupBy(_ID).count(),
        [_ID],
        first=F.min(_ID),
        last=F.max(_ID),
        repeated=F.count_if(F.col("count") > 1),
    )
    if ids.measured["repeated"]:
        df = df.dropDuplicates([_ID])

    previous_version = bronze.version()
    if previous_version.folders:
        # IDs are sequential, so a range filter lets the scan skip most older files.
        in_range = F.col(_ID).between(ids.measured["first"], ids.measured["last"])
        overlapping = bronze.read().where(in_range)
        stored = LookupTable(ids.matches_in(overlapping.select(_ID)), [_ID])
        if stored.count:
            log.warning(
                "%s: skipped %d snapshots whose id it has",
                bronze.spec.name,
                stored.count,
            )
            bronze.append(stored.attach(df, "anti"), batch)
            return bronze.read_added(previous_version).unionByName(
                stored.matches_in(overlapping)
            )
    bronze.append(df, batch)
    return bronze.read_added(previous_version)


def compute_ingestion_stats(bronze: DataFrame) -> DataFrame:
    """Compute snapshot and null payload counts, total bytes and time range per landing date."""
    return bronze.groupBy(F.to_date("loaded_at").alias("landing_date")).agg(
        F.count("*").alias("snapshots"),
        F.count_if(F.isnull("raw_json")).alias("null_payloads"),
        F.zeroifnull(F.sum(F.octet_length("raw_json"))).alias("payload_bytes"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
