from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_rows
from tickmart.llm import hilbert, queries, queries_sql


def assert_sharded_in_curve_order(sharded: pd.DataFrame) -> None:
    ordered = sharded.sort_values(["shard", "slot"])
    assert (ordered.slot == ordered.groupby("shard").cumcount()).all()
    assert ordered.curve_index.is_monotonic_increasing


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    coords = [
        F.expr(f"shiftright(id, {axis * bits}) % {1 << bits}") for axis in range(axes)
    ]
    grid = spark.range(1 << axes * bits)
    indices, cells = zip(
        *sorted(
            grid.select(hilbert.hilbert_index(coords, bits), F.array(*coords)).collect()
        )
    )
    assert list(indices) == list(range(1 << axes * bits))
    assert (np.abs(np.diff(cells, axis=0)).sum(axis=1) == 1).all()


def test_shards_stay_balanced_with_skew_nulls_and_duplicates(spark):
    df = spark.range(1_003).selectExpr(
        "CASE WHEN id < 10 THEN NULL WHEN id < 30 THEN 10 ELSE id END AS doc_id",
        "CASE WHEN id < 600 THEN 'hot' WHEN id % 7 > 0 THEN concat('s', id % 13) END AS source",
        "CASE WHEN id < 600 THEN 1 WHEN id % 5 = 0 THEN double('NaN') ELSE id / 3 END AS quality",
    )
    sharded = hilbert.assign_shards(
        with_conflicting_columns(df), ["source", "quality"], 5
    ).toPandas()
    assert sorted(sharded.shard.value_counts()) == [200, 200, 201, 201, 201]
    assert sharded.run.value_counts().max() < 60
    assert sharded.columns.is_unique and (sharded["key"] == "extra").all()
    assert_sharded_in_curve_order(sharded)


def test_shards_can_be_balanced_by_weight(spark):
    df = spark.range(900).selectExpr(
        "id AS doc_id", "nullif(id * id % 500, 4) AS bytes"
    )
    sharded = hilbert.assign_shards(df, ["bytes"], 4, weight="bytes").toPandas()
    weights = sharded.bytes.fillna(1).clip(lower=1).groupby(sharded.shard).sum()
    assert len(weights) == 4 and (weights - weights.mean()).abs().max() < 500
    assert_sharded_in_curve_order(sharded)


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    df = spark.range(count).selectExpr("id AS doc_id", "string(NULL) AS source")
    sharded = hilbert.assign_shards(df, ["source"], 8).collect()
    assert (
        [row.slot for row in sharded]
        == [0] * count
        == [0] * len({row.shard for row in sharded})
    )


def test_filter_on_either_dimension_prunes_files(spark, tmp_path):
    df = spark.range(4_096).selectExpr("id AS doc_id", "id % 64 AS x", "id DIV 64 AS y")
    sharded = hilbert.assign_shards(df, ["x", "y"], 4, run_rows=64)
    hilbert.write_shards(sharded, ["x", "y"], str(tmp_path))
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) == 64
    for name in "xy":
        actual = hilbert.read_bounding_box(spark, str(tmp_path), {name: (17, 22)})
        assert_same_rows(
            actual.select(*df.columns), df.where(F.col(name).between(17, 22))
        )
        assert actual.select("run").distinct().count() == 8


def test_job_shards_every_document_without_python_udfs(spark, sample_dir, capsys):
    result = queries.document_shards(spark, sample_dir)
    sharded = result.toArrow()
    expected = run_sql(queries_sql.DOCUMENT_SIZES, sample_dir)
    assert_same_rows(sharded.select(expected.column_names), expected)
    counts = sharded.to_pandas().shard.value_counts()
    assert sorted(counts.index) == list(range(8)) and counts.max() - counts.min() <= 1
    assert_sharded_in_curve_order(sharded.to_pandas())
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "from_json")
    )
