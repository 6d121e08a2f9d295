"""Time-based splitting of feature rows into training and holdout sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.sources.workspace import materialize


@dataclass(frozen=True)
class HoldoutSplit:
    """Aggregated training statistics and unaggregated holdout rows."""

    training: DataFrame
    held_out: DataFrame


def split_and_aggregate(
    df: DataFrame,
    holdout_start: datetime,
    value_cols: Sequence[str],
    group_key_fn: Callable[[str], Column],
    *agg_exprs: Column,
) -> HoldoutSplit:
    """Split rows of ``coin``, ``extracted_at``, ``next_time`` and ``value_cols`` by time.

    A row is used for training only if its label is known (at ``next_time``) before the holdout
    period. Training rows are grouped by ``group_key_fn`` of each value column and reduced with
    ``agg_exprs``. One aggregation yields both sets, so the feature windows are computed once.
    """
    is_holdout = F.col("extracted_at") >= holdout_start
    key_cols = [
        F.when(is_holdout, F.col(name)).alias(name) for name in ("coin", "extracted_at")
    ]
    group_cols = [
        F.when(is_holdout, F.col(name)).otherwise(group_key_fn(name)).alias(name)
        for name in value_cols
    ]
    eligible_df = df.where(is_holdout | (F.col("next_time") < holdout_start))
    aggregated_df = materialize(
        eligible_df.groupBy(*key_cols, *group_cols).agg(*agg_exprs)
    )
    return HoldoutSplit(
        aggregated_df.where("coin IS NULL").drop("coin", "extracted_at"),
        aggregated_df.where("coin IS NOT NULL").select(
            "coin", "extracted_at", *value_cols
        ),
    )
