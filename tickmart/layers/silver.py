"""Silver layer: one valid price per coin and time. First write wins, so retries are idempotent."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.clock import date_pruning_filter, utc_date, in_time_range
from tickmart.layers import quarantine
from tickmart.layers.entries import PRICE_FIELD, validate_members, validate_staged
from tickmart.operators.lookup import LookupTable
from tickmart.operators.series import Series, group_into_chunks
from tickmart.schemas import COUNT, PRICE_SUM, REAL, REJECTED_RECORDS, SILVER, TEXT
from tickmart.sources.tables import Table
from tickmart.sources.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

KEY = list(SILVER.key)
DEFAULT_SOURCE = "price_api"
# Number of coins per price API request.
REQUEST_SIZE = 15


@dataclass(frozen=True)
class LoadReport:
    """Counts of valid and rejected input rows, and of rows inserted into silver."""

    valid: int
    rejected: int
    inserted: int


def to_price_series(prices: DataFrame, *extra_cols: str) -> Series:
    """Build a time-ordered price series per coin, including any ``extra_cols``."""
    df = prices.select("coin", "extracted_at", "price_usd", *extra_cols)
    return Series(df, ["coin"], "extracted_at")


def to_positive_price_series(prices: DataFrame) -> Series:
    """Filter :func:`to_price_series` to positive prices, safe for logarithms and division."""
    return to_price_series(prices).where("price_usd > 0")


def load_staged(silver: Table, staged: DataFrame) -> LoadReport:
    """Insert valid staged rows with new keys, keeping the lowest ``row_id`` per key.

    Rejected rows are written to the quarantine table alongside silver.
    """
    raw_cols = {"raw_value": F.lit(None).cast(TEXT), "raw_price": F.col("price")}
    candidates = _deduplicate_candidates(
        validate_staged(staged).withColumns(raw_cols), "row_id"
    )
    _quarantine_rejects(silver, "staged", candidates)
    if not candidates.measured["valid"]:
        return _build_load_report(candidates, 0)
    new_rows = candidates.join(_read_overlapping_rows(silver, candidates), "anti")
    inserts = new_rows.withColumn("snapshot_id", F.lit(None).cast(COUNT))
    return _build_load_report(candidates, silver.append(_to_silver_rows(inserts)))


def load_snapshots(
    silver: Table, bronze: DataFrame, stream_id: str | None = None
) -> LoadReport:
    """Insert valid entries with new keys, keeping the lowest ``snapshot_id`` per key.

    Rejected entries and malformed payloads are written to the quarantine table alongside silver.

    Loads sharing a ``stream_id`` are deduplicated together: an earlier snapshot that arrives late
    overwrites that stream's own rows for the same keys. No other rows are ever updated.
    """
    candidates = _build_snapshot_candidates(bronze)
    _quarantine_rejects(silver, "snapshots", candidates)
    if not candidates.measured["valid"]:
        return _build_load_report(candidates, 0)
    stream_snapshot_id = F.when(
        F.col("stream_id") == F.lit(stream_id), F.col("snapshot_id")
    )
    existing_keys = _read_overlapping_rows(silver, candidates).select(
        *KEY, F.lit(True).alias("held"), stream_snapshot_id.alias("holder")
    )
    joined = candidates.join(existing_keys, "left")
    if stream_id is not None:
        joined, metrics = materialize_with_metrics(
            joined.where("coin IS NOT NULL AND (held IS NULL OR snapshot_id < holder)"),
            overtaken=F.count("held"),
        )
        if metrics["overtaken"]:
            silver.correct(_to_silver_rows(joined.where("held"), stream_id))
    return _build_load_report(
        candidates,
        silver.append(_to_silver_rows(joined.where("held IS NULL"), stream_id)),
    )


def rebuild_from_bronze(silver: Table, bronze: DataFrame) -> LoadReport:
    """Overwrite silver with rows derived solely from bronze."""
    candidates = _build_snapshot_candidates(bronze)
    return _build_load_report(
        candidates, silver.replace(_to_silver_rows(candidates.table))
    )


def compact(silver: Table) -> int:
    """Compact silver into UTC date partitions, sorting each file by coin and descending time.

    Loads append unpartitioned files, which is cheap. After compaction, a single-date read scans one
    partition, and a single-coin read skips files using their statistics. Row values are unchanged,
    and only dates with new rows since the last compaction are rewritten.
    """
    layout = replace(
        silver.spec.in_date_folders("extracted_at"), rule="true", ranged=True
    )
    return silver.beside(layout).compact()


def compute_control_totals(prices: DataFrame) -> DataFrame:
    """Compute control totals per UTC date for reconciling copies of silver."""
    return prices.groupBy(utc_date("extracted_at").alias("price_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("coin").alias("coins"),
        F.sum("price_usd").cast(PRICE_SUM).alias("price_sum"),
        F.min("extracted_at").alias("first_time"),
        F.max("extracted_at").alias("last_time"),
    )


def to_documents(prices: DataFrame, chunk_size: int = REQUEST_SIZE) -> DataFrame:
    """Serialize each timestamp's prices to API-format JSON, in sorted ``chunk_size``-coin chunks."""
    df = prices.select("extracted_at", "coin", "price_usd")
    member = F.struct("coin", F.struct(F.col("price_usd").alias(PRICE_FIELD)))
    return group_into_chunks(
        df, ["extracted_at"], "coin", chunk_size, "document_no"
    ).agg(
        F.count("*").cast("int").alias("coins"),
        F.min("coin").alias("first_coin"),
        F.max("coin").alias("last_coin"),
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(member)))).alias(
            "raw_json"
        ),
    )


def _build_snapshot_candidates(bronze: DataFrame) -> LookupTable:
    validated = validate_members(bronze).where("coin IS NOT NULL OR NOT readable")
    extra_cols = {
        "price_time": F.col("snapshot_ts"),
        "raw_price": F.lit(None).cast(REAL),
    }
    return _deduplicate_candidates(validated.withColumns(extra_cols), "snapshot_id")


def _deduplicate_candidates(validated: DataFrame, id_col: str) -> LookupTable:
    """Keep the first valid row per key and collect the input's row counts and time range.

    Each distinct rejected row is retained with a null key, so one pass yields both valid and
    rejected rows.
    """
    is_valid = F.isnull("reason")
    reject_cols = {
        "record_id": id_col,
        "refused_coin": "coin",
        "price_time": "price_time",
        "raw_value": "raw_value",
    }
    candidates = validated.groupBy(
        F.when(is_valid, F.col("coin")).alias("coin"),
        F.when(is_valid, F.col("price_time")).alias("extracted_at"),
        "reason",
        *(
            F.when(~is_valid, F.col(source)).alias(name)
            for name, source in reject_cols.items()
        ),
    ).agg(
        F.min_by("price_usd", id_col).alias("price_usd"),
        F.min(id_col).alias(id_col),
        F.first("raw_price").alias("raw_price"),
        # A malformed payload does not count as an entry.
        F.expr("count_if(reason IS DISTINCT FROM 'bad_payload') AS offered"),
    )
    return LookupTable(
        candidates,
        KEY,
        valid=F.expr("coalesce(sum(if(coin IS NULL, 0, offered)), 0)"),
        rejected=F.expr("coalesce(sum(if(coin IS NULL, offered, 0)), 0)"),
        dates=F.collect_set(utc_date("extracted_at")),
        first=F.min(F.unix_micros("extracted_at")),
        last=F.max(F.unix_micros("extracted_at")),
    )


def _quarantine_rejects(silver: Table, source: str, candidates: LookupTable) -> None:
    rejects = candidates.table.where("reason IS NOT NULL").withColumn(
        "coin", F.col("refused_coin")
    )
    quarantine.record_load(silver.beside(REJECTED_RECORDS).create(), source, rejects)


def _read_overlapping_rows(silver: Table, candidates: LookupTable) -> DataFrame:
    """Read the silver rows that could match a candidate key, pruning by date and time range."""
    dates, start, end = (
        candidates.measured[name] for name in ("dates", "first", "last")
    )
    predicate = in_time_range("extracted_at", start, end) & date_pruning_filter(
        "extracted_at", dates
    )
    return silver.read(dates).where(predicate)


def _to_silver_rows(candidates: DataFrame, stream_id: str | None = None) -> DataFrame:
    return candidates.where("coin IS NOT NULL").withColumns(
        {
            "price_id": F.lit(None).cast(COUNT),
            "source": F.lit(DEFAULT_SOURCE),
            "loaded_at": F.current_timestamp(),
            "stream_id": F.lit(stream_id).cast(TEXT),
        }
    )


def _build_load_report(candidates: LookupTable, num_inserted: int) -> LoadReport:
    report = LoadReport(
        candidates.measured["valid"], candidates.measured["rejected"], num_inserted
    )
    log.info("silver: %s", report)
    return report
