"""Tests for pruning rows with a Bloom filter before a shuffle."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tickmart.operators.key_filter import KeyBloomFilter
from tickmart.operators.lookup import LookupTable
from tickmart.session import BROADCAST_THRESHOLD_BYTES, configured


@pytest.mark.parametrize(("limit", "most"), [(1 << 20, 1_600), (0, 20_000)])
def test_bloom_filter_has_no_false_negatives_or_lost_rows(spark, limit, most):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    with configured(spark, {BROADCAST_THRESHOLD_BYTES.key: limit}):
        bloom_filter = KeyBloomFilter(keys_df, ["id"], 1_000)
    candidates = collect_sorted_rows(bloom_filter.likely(df))
    pruned = collect_sorted_rows(bloom_filter.ruled_out(df))
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates) and len(candidates) <= most
    )
    assert sorted(candidates + pruned) == collect_sorted_rows(df)


def test_lookup_prefilters_rows_when_key_hashes_exceed_broadcast_threshold(spark):
    df = spark.range(20_000).withColumn("held", F.lit(True))
    with configured(spark, {BROADCAST_THRESHOLD_BYTES.key: 4_000}):
        lookup = LookupTable(spark.range(-20, 20_000, 20), ["id"])
        assert lookup._likely_matches(df).count() < 1_600
        assert collect_sorted_rows(lookup.join(df, "anti")) == [(-20,)]
        assert lookup.attach(df, "semi").count() == 1_000
