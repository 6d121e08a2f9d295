"""The command line: ``python -m tickmart <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickmart.layers import archive, migration, serving, silver
from tickmart.layers.lake import MARTS, Lake
from tickmart.plans.catalog import all_jobs
from tickmart.schemas import COIN_WATCHLIST, SILVER, STAGED_PRICES
from tickmart.session import build_session
from tickmart.sources import landing
from tickmart.sources.inputs import read_input, read_snapshots
from tickmart.sources.tables import Table
from tickmart.streaming.ingest import start_silver_stream


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickmart").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def create(spark: SparkSession, options: Namespace) -> None:
    """Create the absent tables of a lake, empty or as copies of existing Parquet data."""
    Lake(spark, options.lake).create(dict(options.seed))


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Import a database's CSV dumps of the snapshots, silver and the gold marts."""
    print(migration.import_dump(spark, options.dump, options.lake))


def run(spark: SparkSession, options: Namespace) -> None:
    """Load snapshots into bronze and silver, refresh all marts, and report what was written."""
    if options.data:
        snapshots = read_snapshots(spark, options.data)
    elif options.landing:
        snapshots = landing.read_landed_snapshots(spark, options.landing)
    else:
        snapshots = landing.read_responses(
            spark, options.responses, options.logical_date
        )
    lake = Lake(spark, options.lake).create()
    if options.incremental:
        print(lake.run_incremental(snapshots, options.wall_clock))
        return
    print(lake.run(snapshots, options.wall_clock, options.since))
    # The totals read every table in full, which an incremental run is there to avoid.
    if options.since is None:
        lake.table_totals().show(truncate=False)


def load(spark: SparkSession, options: Namespace) -> None:
    """Validate flat staged rows and insert those with new keys into silver."""
    staged = read_input(spark, options.data, STAGED_PRICES)
    print(silver.load_staged(Lake(spark, options.lake).create()["silver"], staged))


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream the landed files that are new into bronze and silver."""
    lake = Lake(spark, options.lake).create()
    snapshots = landing.stream_landed_snapshots(spark, options.landing)
    start_silver_stream(
        snapshots, lake["bronze"], lake["silver"], options.every
    ).awaitTermination()


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh marts from silver as it is."""
    Lake(spark, options.lake).refresh_marts(options.mart or MARTS, options.since)


def replay(spark: SparkSession, options: Namespace) -> None:
    """Rebuild a silver table from a lake's bronze alone."""
    raw = Lake(spark, options.lake)["bronze"].read()
    print(silver.rebuild_from_bronze(Table.open(spark, SILVER, options.into), raw))


def export(spark: SparkSession, options: Namespace) -> None:
    """Write silver out as JSON snapshots in the price service's format."""
    documents = silver.to_documents(Lake(spark, options.lake)["silver"].read())
    landing.write_export(documents, options.into)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Move what was loaded into silver since the last compaction into sorted date folders."""
    silver.compact(Lake(spark, options.lake)["silver"])


def retire(spark: SparkSession, options: Namespace) -> None:
    """Move the coins that have left the watchlist from silver and the gold marts to archives."""
    coins = archive.get_retired_coins(
        read_input(spark, options.data, COIN_WATCHLIST), options.by
    )
    print(archive.archive_coins(Lake(spark, options.lake), coins))


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that no table of a lake needs any more. Nothing is deleted."""
    for table in Lake(spark, options.lake).tables.values():
        for folder in table.unused_folders():
            print(folder)


def prices(spark: SparkSession, options: Namespace) -> None:
    """List every coin's newest price, dearest first."""
    ranked = serving.rank_coins_by_price(Lake(spark, options.lake)["latest"].read())
    _write_or_show(ranked.orderBy("position"), options)


def history(spark: SparkSession, options: Namespace) -> None:
    """Show one coin's most recent daily summaries."""
    daily = Lake(spark, options.lake)["daily"]
    _write_or_show(
        serving.read_coin_history(daily, options.coin, options.days), options
    )


def movers(spark: SparkSession, options: Namespace) -> None:
    """Show the coins with the highest 24-hour change."""
    changes = Lake(spark, options.lake)["changes"].read()
    _write_or_show(serving.top_movers(changes, options.count), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the tables of a lake."""
    Lake(spark, options.lake).create_views(dict(options.view))
    _write_or_show(spark.sql(options.query), options)


def job(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made jobs on a data folder or a lake."""
    chosen = all_jobs()[options.name]
    given = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if surplus := sorted(given.keys() - inspect.signature(chosen).parameters.keys()):
        raise SystemExit(
            f"{options.name} does not take {', '.join(map(_flag, surplus))}."
        )
    _write_or_show(chosen(spark, options.data, **given), options)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


# The parameters that some of the jobs have, each with its type and meaning.
_JOB_OPTIONS = {
    "root": (
        str,
        "folder for the tables that the job writes, and from which a stream resumes",
    ),
    "coin": (str, "the coin to show, or to measure the others against"),
    "zone": (str, "time zone of the reported dates"),
    "since": (_instant, "time from which loaded rows count as new"),
    "retired_by": (_instant, "time by which a coin must have left the watchlist"),
    "held_out_from": (_instant, "time at which a model's training period ends"),
}


def _build_parser() -> ArgumentParser:
    one_writer = (
        "Only one command, a running ingest included, may write to a lake at a time."
    )
    parser = ArgumentParser(prog="tickmart", epilog=one_writer)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="command")

    lake = ArgumentParser(add_help=False)
    lake.add_argument(
        "--lake", required=True, help="folder that holds the seven tables"
    )
    since = ArgumentParser(add_help=False)
    since.add_argument(
        "--since", type=_instant, help="restate only what was loaded from then on"
    )
    result = ArgumentParser(add_help=False)
    result.add_argument("--output", help="write all rows to this new Parquet folder")
    result.add_argument(
        "--show", type=int, default=50, help="otherwise, print this many"
    )

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name, about = command.__name__, command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=about, description=about
        )
        added.set_defaults(command=command)
        return added

    pairs = {"nargs": 2, "action": "append", "default": []}
    creating = add(create, lake)
    creating.add_argument(
        "--seed", **pairs, metavar=("TABLE", "PARQUET"), help="earlier rows"
    )

    add(migrate, lake).add_argument(
        "--dump", required=True, help="holds a CSV folder per table"
    )

    running = add(run, lake, since)
    source = running.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder that holds price_snapshots.parquet")
    source.add_argument("--landing", help="folder of landed JSON records")
    source.add_argument(
        "--responses", help="folder of bare responses, named <serial number>.json"
    )
    running.add_argument(
        "--logical-date", type=_instant, help="time that bare responses stand for"
    )
    running.add_argument(
        "--wall-clock", action="store_true", help="date prices by their landing"
    )
    running.add_argument(
        "--incremental",
        action="store_true",
        help="restate only what these snapshots affect",
    )

    loading = add(load, lake)
    loading.add_argument(
        "--data", required=True, help="folder that holds staged_prices.parquet"
    )

    ingesting = add(ingest, lake)
    ingesting.add_argument(
        "--landing", required=True, help="folder of landed JSON records"
    )
    ingesting.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )

    refreshing = add(refresh, lake, since)
    refreshing.add_argument(
        "--mart", action="append", choices=MARTS, help="default: all"
    )
    add(replay, lake).add_argument(
        "--into", required=True, help="lake that gets the silver table"
    )
    add(export, lake).add_argument(
        "--into", required=True, help="new folder for the JSON files"
    )
    add(compact, lake)
    retiring = add(retire, lake)
    retiring.add_argument(
        "--data", required=True, help="folder that holds coin_watchlist.parquet"
    )
    retiring.add_argument(
        "--by", type=_instant, default=datetime.now(UTC), help="default: now"
    )
    add(unused, lake)

    add(prices, lake, result)
    one_coin = add(history, lake, result)
    one_coin.add_argument("--coin", required=True)
    one_coin.add_argument("--days", type=int, default=30)
    add(movers, lake, result).add_argument("--count", type=int, default=10)

    querying = add(sql, lake, result)
    querying.add_argument("query")
    querying.add_argument(
        "--view", **pairs, metavar=("TABLE", "NAME"), help="rename for the query"
    )

    any_job = add(job, result)
    any_job.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one of: %(choices)s"
    )
    any_job.add_argument(
        "--data", required=True, help="folder of input tables, or a lake"
    )
    for name, (kind, meaning) in _JOB_OPTIONS.items():
        any_job.add_argument(_flag(name), type=kind, help=meaning)
    return parser
