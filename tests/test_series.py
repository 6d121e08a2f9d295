"""Test that operators over sliced series match the unsliced reference computation."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows
from tickmart import session
from tickmart.functions.clock import DAY, HOUR
from tickmart.operators.asof import join_as_of, with_lookbacks
from tickmart.operators.cuts import IS_OWN_ROW, SPLIT_POINTS, SliceBoundaries
from tickmart.operators.hot_keys import HotKeys, salt_bucket_size
from tickmart.operators.lookup import LookupTable
from tickmart.operators.quantiles import exact_medians
from tickmart.operators.series import (
    Series,
    running_last,
    running_max,
    running_min,
    running_sum,
)
from tickmart.operators.smoothing import with_exponential_averages
from tickmart.operators.trailing import with_trailing_statistics

pytestmark = pytest.mark.usefixtures("at_scale")

ROWS_PER_KEY = {"hot": 3000, "warm": 400, "cold": 40, "lone": 1}


@pytest.fixture(scope="module")
def table():
    """Time series with bursts, on-the-hour timestamps, multi-day gaps and duplicate values."""
    rng, rows = random.Random(5), []
    for key, size in ROWS_PER_KEY.items():
        times = set()
        while len(times) < size:
            day = rng.choice([-2, -1, 0, 1, 2, 3, 8, 9, 40]) * DAY
            offsets = [rng.randrange(DAY), rng.randrange(24) * HOUR, rng.randrange(300)]
            times.add(day + rng.choice(offsets[day == 9 * DAY :]))
        rows += [(key, time, float(rng.randrange(1, 50))) for time in sorted(times)]
    return pd.DataFrame(rows, columns=["key", "micros", "value"])


@pytest.fixture
def rows(spark, table):
    return spark.createDataFrame(table.sample(frac=1, random_state=0))


def reference_window():
    return Window.partitionBy("key").orderBy("micros")


def align_to_table_order(df, table):
    return table[["key", "micros"]].merge(
        df.toPandas(), validate="one_to_one", how="left"
    )


@pytest.mark.parametrize(
    "piece_rows, before, after", [(1, 29, 3), (60, 1, 1), (600, 29, 0)]
)
def test_row_windows_across_slices(spark, rows, piece_rows, before, after):
    def add_rolling_sum(df, window):
        return df.withColumn(
            "sum", F.sum("value").over(window.rowsBetween(-before, after))
        )

    spark.conf.set(session.ROWS_PER_CHUNK.key, piece_rows)
    series = Series(rows, ["key"], "micros").with_neighbours(
        add_rolling_sum, before, after
    )
    assert series.cuts is not None
    assert_same_rows(series.to_frame(), add_rolling_sum(rows, reference_window()))


def test_slice_sizes_are_bounded(rows):
    series = Series(rows, ["key"], "micros").padded(before=2)
    sizes = (
        series.rows.groupBy(*series.slice_keys)
        .agg(F.count("*"), F.count_if(IS_OWN_ROW))
        .collect()
    )
    assert max(size for *_, size, _ in sizes) < 3 * session.ROWS_PER_CHUNK.of(
        rows.sparkSession
    )
    assert sum(unpadded_size for *_, unpadded_size in sizes) == sum(
        ROWS_PER_KEY.values()
    )


def test_split_metadata_is_bounded(spark, rows):
    with session.configured(spark, {session.MAX_CHUNKS.key: 8}):
        boundaries = SliceBoundaries.plan(rows, ["key"], "micros")
        hot_keys = HotKeys.find(rows, ["key"], 1)
    assert [
        (row.key, len(row[SPLIT_POINTS]) <= 10) for row in boundaries.table.collect()
    ] == [("hot", True)]
    assert [
        (key, num_buckets <= 10)
        for key, num_buckets in collect_sorted_rows(hot_keys.table)
    ] == [("hot", True)]


def test_salt_bucket_size_scales_with_input_and_warns_when_large(spark, caplog):
    assert salt_bucket_size(spark, 100, total=1_000) == 100
    assert not caplog.records
    assert (
        salt_bucket_size(spark, 100, total=session.MAX_CHUNKS.default * 10**7) == 10**7
    )
    assert session.MAX_CHUNKS.key in caplog.text


def test_running_aggregates_across_slices(rows):
    value = F.col("value")
    sparse_value = F.expr("if(micros % 997 = 5, value, NULL)")
    aggregates = {
        "sum": running_sum(value),
        "max": running_max(sparse_value),
        "min": running_min(value),
        "last": running_last(sparse_value),
        "earlier": running_last(sparse_value, exclusive=True),
    }
    sliced = Series(rows, ["key"], "micros").with_running(**aggregates)
    expected = rows.withColumns(
        {name: agg.over(reference_window()) for name, agg in aggregates.items()}
    )
    assert_same_rows(sliced.to_frame(), expected)


def test_numbering_without_keys_is_global_and_ranks_ties_equally(rows):
    numbered = Series(rows, [], "value").numbered("place")
    assert numbered.cuts is not None
    expected = rows.withColumn("place", F.count("*").over(Window.orderBy("value")))
    assert_same_rows(numbered.to_frame(), expected)


def test_lookbacks_across_slices_and_gaps(rows, table):
    spans = {"day": DAY, "week": 7 * DAY}
    timestamped_df = rows.withColumn("time", F.timestamp_micros("micros"))
    actual = with_lookbacks(timestamped_df, ["key"], "time", "value", spans)
    actual = align_to_table_order(
        actual.withColumn("micros", F.unix_micros("time")), table
    )
    for name, span in spans.items():
        for _, series in table.groupby("key"):
            match_indices = (
                np.searchsorted(series.micros, series.micros - span, side="right") - 1
            )
            expected = np.where(
                match_indices >= 0, series.value.to_numpy()[match_indices], np.nan
            )
            np.testing.assert_array_equal(
                actual.loc[series.index, f"value_{name}"], expected
            )

    with pytest.raises(ValueError, match="whole number of days"):
        with_lookbacks(timestamped_df, ["key"], "time", "value", {"hour": HOUR})


def test_trailing_statistics_across_slices_and_gaps(rows, table):
    reference_funcs = {
        "count": len,
        "mean": np.mean,
        "min": np.min,
        "max": np.max,
        "stddev": lambda values: values.std(ddof=1) if len(values) > 1 else 0,
    }
    stat_specs = {
        f"{stat}_{days}": (stat, days * DAY)
        for stat in reference_funcs
        for days in (1, 7)
    }
    timestamped_df = rows.withColumn("time", F.timestamp_micros("micros"))
    actual = with_trailing_statistics(
        timestamped_df, ["key"], "time", "value", **stat_specs
    )
    actual = align_to_table_order(
        actual.withColumn("micros", F.unix_micros("time")), table
    )
    for name, (stat, span) in stat_specs.items():
        for _, series in table.groupby("key"):
            times, values = series.micros.to_numpy(), series.value.to_numpy()
            windows = [
                values[(time - span < times) & (times <= time)] for time in times
            ]
            expected = [reference_funcs[stat](window) for window in windows]
            np.testing.assert_allclose(
                actual.loc[series.index, name], expected, rtol=1e-10
            )


@pytest.mark.parametrize("start", [np.nan, 100.0])
def test_exponential_averages_across_slices_and_arrow_batches(
    spark, rows, table, start
):
    with session.configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}
    ):
        series = Series(rows, ["key"], "micros")
        smoothed = with_exponential_averages(series, "value", {"e": 0.99}, start)
        actual = align_to_table_order(smoothed, table)
    for _, series in table.groupby("key"):
        expected = (
            pd.Series([start, *series.value]).ewm(alpha=0.01, adjust=False).mean()[1:]
        )
        np.testing.assert_allclose(actual.e[series.index], expected, rtol=1e-12)


@pytest.mark.parametrize("value", ["value", "micros"])
def test_exact_medians_across_slices(rows, table, value):
    actual = exact_medians(
        rows.withColumn(value, F.col(value).cast("double")), ["key"], value
    )
    assert (
        dict(collect_sorted_rows(actual))
        == table.groupby("key")[value].median().to_dict()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how):
    labels = spark.createDataFrame(
        [("hot", 1), ("cold", 2), ("absent", 3)], "key string, n int"
    )
    lookup = LookupTable(labels, ["key"])
    assert not lookup.small
    assert_same_rows(lookup.attach(rows, how), rows.join(labels, "key", how))


@pytest.mark.parametrize("limit", [0, 100, 10_000], ids=["nothing", "hashes", "keys"])
def test_lookup_is_exact_regardless_of_broadcast_threshold(spark, rows, table, limit):
    spark.conf.set(session.BROADCAST_THRESHOLD_BYTES.key, limit)
    near_epoch = table[
        (table.key == "hot") & table.micros.between(0, 300)
    ].micros.tolist()
    # The micros join key is int here but bigint in rows; equal values must still hash the same.
    keys = [("hot", near_epoch[0]), ("hot", near_epoch[1]), ("absent", 0)]
    lookup = LookupTable(
        spark.createDataFrame(keys, "key string, micros int"), ["key", "micros"]
    )
    assert collect_sorted_rows(lookup.matches_in(rows), "key", "micros") == keys[:2]
    assert collect_sorted_rows(lookup.join(rows, "anti")) == keys[2:]


def test_as_of_join_matches_pandas_merge_asof(rows, table):
    queries = table[["key", "micros"]].assign(micros=table.micros // HOUR * HOUR)
    actual = join_as_of(
        rows.sparkSession.createDataFrame(queries), rows, ["key"], "micros"
    )
    sorted_inputs = (pdf.sort_values("micros") for pdf in (queries, table))
    expected = pd.merge_asof(*sorted_inputs, on="micros", by="key")
    assert_same_rows(actual, rows.sparkSession.createDataFrame(expected))
