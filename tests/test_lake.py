"""Tests for loads and full pipeline runs: their output and behavior when rerun or interrupted."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    RUN_INTERVAL,
    START,
    create_df,
    build_silver_rows,
    build_scheduled_quotes,
    create_prices_df,
    read_price_history,
    collect_sorted_rows,
    build_snapshot,
    write_input_tables,
)
from tickmart import schemas
from tickmart.layers import bronze, silver
from tickmart.layers.silver import LoadReport
from tickmart.plans import loads
from tickmart.sources.tables import Table

SNAPSHOTS = [
    build_snapshot(1, '{"a": {"usd": 1}, "b": {"usd": 2}, "c": {}}'),
    build_snapshot(2, '{"a": {"usd": 9}, "c": {"usd": 3}}'),
    build_snapshot(3, '{"a": {"usd": 2}}', START + DAY),
    build_snapshot(4, None),
]
LINEAGE_COLUMNS = ("snapshot_id", "stream_id")


@pytest.fixture
def snapshots(spark):
    return create_df(spark, schemas.PRICE_SNAPSHOTS, SNAPSHOTS)


def staged(spark, *quotes):
    rows = [(row_id, coin, value, START, START) for row_id, coin, value in quotes]
    return create_df(spark, schemas.STAGED_PRICES, rows)


def test_load_keeps_first_valid_row_per_key(spark):
    table = Table.open(spark, schemas.SILVER)
    first_report = silver.load_staged(
        table, staged(spark, (7, "a", 3.0), (6, "a", 2.0), (5, "a", -1.0))
    )
    second_report = silver.load_staged(
        table, staged(spark, (1, "a", 9.0), (2, "A", 4.0))
    )
    assert (first_report, second_report) == (LoadReport(2, 1, 1), LoadReport(2, 0, 1))
    assert collect_sorted_rows(table.read(), "coin", "price_usd") == [
        ("A", 4),
        ("a", 2),
    ]


def test_load_skips_write_when_no_rows_are_valid(spark, tmp_path):
    table = Table.open(spark, schemas.SILVER, str(tmp_path))
    assert silver.load_staged(table, staged(spark, (1, "", 1.0))) == LoadReport(0, 1, 0)
    assert not Path(table.path, "data").exists()


def test_compaction_sorts_partitions_and_later_loads_skip_existing_keys(
    spark, snapshots, tmp_path
):
    quotes = [
        quote
        for coin in "bac"
        for quote in build_scheduled_quotes(coin, [1, 2, 3, 4, 5], START + RUN_INTERVAL)
    ]
    data_dir = write_input_tables(
        tmp_path / "data", silver_prices=build_silver_rows(quotes)
    )
    loads.silver_compaction(spark, data_dir, str(tmp_path))
    table = Table(spark, str(tmp_path), schemas.SILVER)

    for file in Path(table.path).rglob("*.parquet"):
        rows = pq.ParquetFile(file).read()
        assert rows == rows.sort_by(
            [("coin", "ascending"), ("extracted_at", "descending")]
        )
        partitions = {
            f"date={extracted_at.date()}"
            for extracted_at in rows["extracted_at"].to_pylist()
        }
        assert partitions == {file.parent.name}
    assert collect_sorted_rows(
        table.read().drop(*LINEAGE_COLUMNS)
    ) == build_silver_rows(quotes)
    assert table.read([START.date()]).count() == 3
    assert silver.load_snapshots(table, bronze.to_bronze_rows(snapshots)).inserted == 3


def test_snapshot_export_round_trips_all_prices(spark, awkward_dir):
    documents = collect_sorted_rows(
        loads.snapshot_export(spark, awkward_dir), "extracted_at", "raw_json"
    )
    parsed = [
        (coin, extracted_at, quote)
        for extracted_at, body in documents
        for coin, quote in json.loads(body, parse_float=Decimal).items()
    ]
    history = read_price_history(awkward_dir)
    expected_quotes = [{"usd": value} for value in history.price_usd]
    assert sorted(parsed) == list(
        zip(history.coin, history.extracted_at, expected_quotes)
    )


def test_to_documents_chunks_coins_in_sorted_order(spark, either_plan):
    coins = [f"coin {i:03}" for i in range(400)]
    documents_df = silver.to_documents(
        create_prices_df(spark, [(coin, START, 1) for coin in coins[::-1]])
    )
    chunks = [coins[start : start + 15] for start in range(0, len(coins), 15)]
    assert [
        (*row[1:5], list(json.loads(row[5])))
        for row in collect_sorted_rows(documents_df)
    ] == [
        (chunk_number, len(chunk), chunk[0], chunk[-1], chunk)
        for chunk_number, chunk in enumerate(chunks, 1)
    ]


def test_earlier_snapshot_overwrites_key_only_within_same_stream(spark):
    def load_snapshot(snapshot_id, stream_id, *coins):
        body = json.dumps({coin: {"usd": snapshot_id} for coin in coins})
        bronze_df = bronze.to_bronze_rows(
            create_df(
                spark, schemas.PRICE_SNAPSHOTS, [build_snapshot(snapshot_id, body)]
            )
        )
        silver.load_snapshots(table, bronze_df, stream_id)
        return dict(collect_sorted_rows(table.read(), "coin", "price_usd"))

    table = Table.open(spark, schemas.SILVER)
    assert load_snapshot(5, "feed", "a") == {"a": 5}
    assert load_snapshot(4, None, "a", "b") == {"a": 5, "b": 4}
    assert load_snapshot(3, "feed", "a", "b", "c") == {"a": 3, "b": 4, "c": 3}
    assert load_snapshot(2, "other feed", "a", "b", "c") == {"a": 3, "b": 4, "c": 3}
