"""Test that streams match batch results across late data, micro-batches, restarts and crashes."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    DAY,
    START,
    assert_same_rows,
    create_df,
    build_silver_rows,
    collect_sorted_rows,
    run_sql,
    to_arrow,
)
from tickmart.layers import bronze
from tickmart.plans import streams, streams_sql
from tickmart.schemas import BRONZE, PRICE_SNAPSHOTS, SILVER_PRICES, STAGED_PRICES
from tickmart.sources import landing
from tickmart.sources.inputs import stream_input
from tickmart.sources.tables import Batch, Table
from tickmart.streaming import ingest, marts, monitors

TABLES = awkward.tables()

STREAMS = {
    streams.stream_snapshots_to_silver: (PRICE_SNAPSHOTS, streams_sql.ADDED_PRICES),
    streams.stream_latest_prices: (STAGED_PRICES, streams_sql.LATEST_STAGED_PRICES),
    streams.stream_feed_health: (STAGED_PRICES, streams_sql.FEED_HEALTH),
    streams.stream_daily_summary: (SILVER_PRICES, streams_sql.DAILY_SUMMARY),
    streams.stream_price_changes: (SILVER_PRICES, streams_sql.PRICE_CHANGES),
    streams.stream_rolling_latest: (SILVER_PRICES, streams_sql.LATEST_ROLLING),
    streams.stream_swing_alerts: (SILVER_PRICES, streams_sql.SWING_ALERTS),
}


def deliveries(spec):
    """Split rows into three batches: silver prices mostly in order, other tables mostly reversed."""
    rng, batches = random.Random(4), [[], [], []]
    rows = sorted(
        TABLES[spec.name], key=lambda row: row[4] if spec is SILVER_PRICES else -row[0]
    )
    for i, row in enumerate(rows):
        batches[rng.randrange(3) if rng.random() < 0.4 else 3 * i // len(rows)].append(
            row
        )
    return batches


def inject_crash_after_next_write(monkeypatch):
    original_record = Table._record

    def record_and_crash(table, version):
        original_record(table, version)
        raise OSError("power cut")

    monkeypatch.setattr(Table, "_record", record_and_crash)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_restarts_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, either_plan, job
):
    spec, sql = STREAMS[job]
    data_dir = tmp_path / "data"
    root = str(tmp_path / "tables")
    source_dir = data_dir / f"{spec.name}.parquet"
    source_dir.mkdir(parents=True)
    if spec is PRICE_SNAPSHOTS:
        existing_prices = to_arrow(SILVER_PRICES, TABLES["silver_prices"])
        pq.write_table(existing_prices, data_dir / "silver_prices.parquet")

    for batch_id, rows in enumerate(deliveries(spec)):
        pq.write_table(to_arrow(spec, rows), source_dir / f"{batch_id}.parquet")
        # A file that was moved in keeps its old modification time and must still be ingested.
        os.utime(source_dir / f"{batch_id}.parquet", (0, 1e9 - batch_id * 1e7))
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                inject_crash_after_next_write(patch)
                job(spark, str(data_dir), root)
        else:
            actual = job(spark, str(data_dir), root)

    assert_same_rows(actual, run_sql(sql, awkward_dir))
    if spec is PRICE_SNAPSHOTS:
        assert Table(spark, root, BRONZE).read().count() == len(TABLES[spec.name])


def test_deduplication_keeps_lowest_row_id_across_batches(spark, tmp_path):
    time = awkward.END
    source_dir = tmp_path / "staged_prices.parquet"
    source_dir.mkdir()
    for row_id in (2, 1, 3):
        row = (row_id, "a", float(row_id), time, time)
        pq.write_table(to_arrow(STAGED_PRICES, [row]), source_dir / f"{row_id}.parquet")
        latest = streams.stream_latest_prices(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
    assert collect_sorted_rows(latest) == [("a", 1, time)]


def test_bronze_ingests_landed_files_unchanged_and_exactly_once(
    spark, at_scale, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    table = Table.open(spark, BRONZE, str(tmp_path))
    first_batch, *later_batches = deliveries(PRICE_SNAPSHOTS)
    for rows in (first_batch, [*first_batch, *later_batches[0], *later_batches[1]]):
        landing.land_snapshots(create_df(spark, PRICE_SNAPSHOTS, rows), landing_dir)
        ingest.start_bronze_stream(
            landing.stream_landed_snapshots(spark, landing_dir), table
        ).awaitTermination()
    version = table.version()
    ingest.start_bronze_stream(
        landing.stream_landed_snapshots(spark, landing_dir), table
    ).awaitTermination()

    assert table.version() == version
    snapshots_df = create_df(spark, PRICE_SNAPSHOTS, TABLES["price_snapshots"])
    assert_same_rows(table.read(), bronze.to_bronze_rows(snapshots_df))


def test_polling_stream_processes_files_as_they_arrive(spark, awkward_dir, tmp_path):
    source_dir = tmp_path / "silver_prices.parquet"
    source_dir.mkdir()
    mart = Table.open(spark, marts.LIVE_DAILY)
    query = marts.start_daily_summary_stream(
        stream_input(spark, str(tmp_path), SILVER_PRICES), mart, "1 second"
    )
    try:
        for batch_id, rows in enumerate(deliveries(SILVER_PRICES)):
            # Files must appear atomically, so write outside the source directory and then rename.
            pq.write_table(to_arrow(SILVER_PRICES, rows), tmp_path / "incoming")
            (tmp_path / "incoming").rename(source_dir / f"{batch_id}.parquet")
            # The first call may return after a poll that started before the file arrived.
            for _ in range(2):
                query.processAllAvailable()
            assert mart.version().has_taken(Batch(query.id, batch_id))
    finally:
        query.stop()
    expected = run_sql(streams_sql.DAILY_SUMMARY, awkward_dir)
    assert_same_rows(mart.read().drop("price_sum"), expected)


def create_file_stream(spark, data_dir, spec, batches):
    """Create a file stream that reads each list of rows as one micro-batch."""
    source_dir = data_dir / f"{spec.name}.parquet"
    source_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(to_arrow(spec, rows), source_dir / f"{batch_id}.parquet")
        os.utime(source_dir / f"{batch_id}.parquet", (0, 1e9 + batch_id))
    return stream_input(spark, str(data_dir), spec, files_per_batch=1)


@pytest.fixture
def folders_read(monkeypatch):
    """Track the maximum number of folders read in a single scan of each table."""
    max_folders, original_scan = {}, Table._scan

    def scan_spy(table, version, folders):
        max_folders[table.spec.name] = max(
            max_folders.get(table.spec.name, 0), len(folders)
        )
        return original_scan(table, version, folders)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    return max_folders


def test_price_changes_retain_thirty_days_of_state_and_apply_late_rows(
    spark, tmp_path, folders_read
):
    days_by_batch = [
        [day for day in range(5 * n, 5 * n + 5) if day != 64] for n in range(19)
    ] + [[64]]
    batches = [
        build_silver_rows(("a", START + day * DAY, day + 1) for day in days)
        for days in days_by_batch
    ]
    mart = Table.open(spark, marts.LIVE_CHANGES)
    marts.start_price_changes_stream(
        create_file_stream(spark, tmp_path, SILVER_PRICES, batches), mart
    ).awaitTermination()

    price_columns = ["current_price", "price_24h_ago", "price_7d_ago", "price_30d_ago"]
    assert collect_sorted_rows(mart.read(), *price_columns) == [(95, 94, 88, 65)]
    pending_df = mart.beside(marts.PENDING_PRICES).read()
    assert collect_sorted_rows(pending_df, "price_usd") == [
        (day + 1,) for day in range(65, 95)
    ]
    assert folders_read["waiting_prices"] <= 11


def test_monitors_scan_only_affected_date_partitions(spark, tmp_path, folders_read):
    times = [START + 14 * n * DAY for n in range(4)]
    price_batches = [build_silver_rows([("a", time, 10)]) for time in times] + [
        build_silver_rows([("a", START + DAY / 8, 12)])
    ]
    alerts = Table.open(spark, monitors.SWING_ALERTS)
    monitors.start_price_swing_monitor(
        create_file_stream(spark, tmp_path, SILVER_PRICES, price_batches), alerts
    ).awaitTermination()
    assert collect_sorted_rows(alerts.read(), "window_start") == [
        (START - DAY / 2,),
        (START,),
    ]

    staged_batches = [[(n % 4, "a", 1.0, None, times[n % 4])] for n in range(5)]
    health = Table.open(spark, monitors.FEED_HEALTH)
    monitors.start_feed_health_monitor(
        create_file_stream(spark, tmp_path, STAGED_PRICES, staged_batches), health
    ).awaitTermination()
    assert collect_sorted_rows(health.read())[0] == (START, 2, 1, 0, 0)
    assert folders_read["price_ranges"] == folders_read["seen_rows"] == 1
