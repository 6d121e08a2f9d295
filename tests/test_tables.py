from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, to_arrow
from tickmart.schemas import COUNT, DATE, TEXT, TableSpec, columns
from tickmart.sources import tables
from tickmart.sources.files import HadoopFolder
from tickmart.sources.tables import WRITE_SETTINGS, Batch, RowCountMismatchError, Table
from tickmart.sources.workspace import ensure_checkpoint_dir

SPEC = TableSpec(
    "tallies",
    columns(day=DATE, name=TEXT, tally=COUNT),
    key=("day", "name"),
    rule="name IS NOT NULL AND coalesce(tally, 0) >= 0",
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [(MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 3)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, SPEC, records).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    pq.write_table(to_arrow(SPEC, INITIAL_ROWS), tmp_path / "seed.parquet")
    return Table.open(spark, SPEC, str(tmp_path), str(tmp_path / "seed.parquet"))


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, rows):
    seed = Path(table.root, "seed.parquet")
    seed_bytes = seed.read_bytes()
    snapshot_df = table.read()
    table.upsert(rows((TUESDAY, "a", None), (TUESDAY, "c", 4)))
    assert collect_sorted_rows(table.read()) == [
        INITIAL_ROWS[0],
        (TUESDAY, "a", None),
        INITIAL_ROWS[2],
        (TUESDAY, "c", 4),
    ]
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    assert seed.read_bytes() == seed_bytes


def test_appended_rows_can_be_read_without_the_seed(table, rows):
    assert table.append(rows((MONDAY, "z", 9))) == 1
    assert table.read().count() == 4
    assert collect_sorted_rows(table.read_added()) == [(MONDAY, "z", 9)]


def test_batch_replay_is_idempotent(table, rows):
    update_exprs = {"tally": F.expr("old.tally + new.tally")}
    for batch in (Batch("one", 0), Batch("one", 0), Batch("one", 1), Batch("other", 0)):
        table.upsert(rows((MONDAY, "a", 10)), batch, update_exprs)
    assert collect_sorted_rows(table.read())[0] == (MONDAY, "a", 31)


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.upsert])
def test_constraint_violation_leaves_table_unchanged(table, rows, write):
    with pytest.raises(PySparkException, match="breaks the rule"):
        write(table, rows((MONDAY, "y", 1), (MONDAY, "z", -1)))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_row_count_mismatch_aborts_commit(table, rows):
    with pytest.raises(RowCountMismatchError):
        table.replace(rows(INITIAL_ROWS[0]), expected_rows=3)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_upsert_and_read_prune_date_partitions(spark, rows):
    table = Table.open(spark, SPEC.in_date_folders("day"))
    table.replace(rows(*INITIAL_ROWS))
    original_folders = set(table.version().folders)
    table.upsert(rows((TUESDAY, "a", 7)))
    unchanged_folders = original_folders & set(table.version().folders)
    assert [folder.rsplit("=")[-1] for folder in unchanged_folders] == [str(MONDAY)]
    assert collect_sorted_rows(table.read([TUESDAY])) == [
        (TUESDAY, "a", 7),
        (TUESDAY, "b", 3),
    ]
    assert table.unused_folders() == [
        f"{table.path}/{folder}" for folder in original_folders - unchanged_folders
    ]


def test_upsert_shuffles_few_rows_from_affected_partitions(spark, rows, monkeypatch):
    table = Table.open(spark, replace(SPEC.in_date_folders("day"), order=("name",)))
    existing_rows = [(MONDAY, f"{i:05d}", 1) for i in range(10_000)]
    table.replace(rows(*existing_rows))
    join_row_counts = []
    original_upsert = tables.upsert

    def upsert_spy(target_df, *args):
        join_row_counts.append(target_df.count())
        return original_upsert(target_df, *args)

    monkeypatch.setattr(tables, "upsert", upsert_spy)
    update_exprs = {"tally": F.expr("old.tally + new.tally")}
    for _ in range(4):
        table.upsert(
            rows((MONDAY, "00000", 2), (TUESDAY, "new", 3)), when_matched=update_exprs
        )
    assert join_row_counts[0] < 100
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, "00000", 9),
        *existing_rows[1:],
        (TUESDAY, "new", 12),
    ]
    files = [uri.removeprefix("file://") for uri in table.read([MONDAY]).inputFiles()]
    names_by_file = [pq.ParquetFile(file).read()["name"].to_pylist() for file in files]
    assert len(files) <= 3 and all(names == sorted(names) for names in names_by_file)


def test_correction_rewrites_only_folder_containing_key(table, rows):
    table.append(rows((MONDAY, "x", 1), (MONDAY, "y", 1)))
    assert table.correct(rows((MONDAY, "x", 5))) == 2
    assert collect_sorted_rows(table.read_added()) == [
        (MONDAY, "x", 5),
        (MONDAY, "y", 1),
    ]


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.replace(rows(INITIAL_ROWS[0]))
    [original_folder] = table.version().folders
    assert table.unused_folders() == []
    table.replace(rows(INITIAL_ROWS[1]))
    assert table.unused_folders() == [f"{table.path}/{original_folder}"]
    assert Path(table.path, original_folder).exists()


def test_read_raises_on_missing_table_or_spec_mismatch(table):
    with pytest.raises(FileNotFoundError):
        table.beside(replace(SPEC, name="absent")).read()
    with pytest.raises(ValueError, match="other columns"):
        table.beside(SPEC.extended(SPEC.name, extra=TEXT)).read()
    with pytest.raises(ValueError, match="dates per folder"):
        table.beside(SPEC.in_date_folders("day", days=7)).read()


def test_create_raises_on_missing_seed(spark, tmp_path):
    table = Table(spark, str(tmp_path), SPEC)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        table.create(seed=str(tmp_path / "mistyped.parquet"))
    assert not table.exists()


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_write_restores_session_config(spark, table, rows):
    original_config = [spark.conf.get(key) for key in WRITE_SETTINGS]
    table.append(rows((MONDAY, "z", 9)))
    assert [spark.conf.get(key) for key in WRITE_SETTINGS] == original_config


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [ensure_checkpoint_dir(configured_spark)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
