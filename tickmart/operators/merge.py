"""Upsert new rows into stored rows by key, like SQL's ``MERGE``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    when_matched: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return all updates plus the unmatched stored rows. Keys must be unique on each side.

    An update replaces the whole row, nulls included, except for the columns in ``when_matched``.
    Those are set to an expression over both rows, such as ``old.count + new.count``.

    A single outer join computes the updates once; an anti join and a union would do so twice.
    """
    old_df = stored.withColumn("_stored", F.lit(True)).alias("old")
    new_df = updates.select(*stored.columns, F.lit(True).alias("_updated")).alias("new")

    def merge_column(name: str) -> Column:
        value = F.expr(f"if(_updated, new.`{name}`, old.`{name}`)")
        if when_matched and name in when_matched:
            value = F.when(
                F.expr("_stored AND _updated"), when_matched[name]
            ).otherwise(value)
        return value.alias(name)

    join_condition = F.expr(" AND ".join(f"old.`{key}` = new.`{key}`" for key in keys))
    return old_df.join(new_df, join_condition, "full").select(
        *map(merge_column, stored.columns)
    )
