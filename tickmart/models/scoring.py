"""Evaluation metrics for binary classification scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.operators.series import Series, running_sum
from tickmart.sources.workspace import materialize


@dataclass(frozen=True)
class ScoreMetrics:
    """Mean squared error and ROC AUC. The AUC is ``None`` unless both classes are present."""

    squared_error: float
    roc_area: float | None


def evaluate_scores(
    df: DataFrame, label_col: str, **scores: Column
) -> dict[str, ScoreMetrics]:
    """Compute exact metrics for all scores in one pass over labelled rows, or ``{}`` if none."""
    score_structs = [
        F.struct(F.lit(name).alias("name"), score.alias("score"))
        for name, score in scores.items()
    ]
    label_counts = materialize(
        df.where(F.isnotnull(label_col))
        .select(
            F.col(label_col).cast("int").alias("label"),
            F.inline(F.array(*score_structs)),
        )
        .groupBy("name", "score")
        .agg(
            F.expr("double(sum(label)) AS yes"), F.expr("double(sum(1 - label)) AS no")
        )
    )
    metrics_df = (
        Series(label_counts, ["name"], "score")
        .with_running(reached=running_sum(F.col("no")))
        .to_frame()
        .groupBy("name")
        .agg(
            F.expr("sum(yes * pow(1 - score, 2) + no * pow(score, 2)) / sum(yes + no)"),
            F.expr("try_divide(sum(yes * (reached - no / 2)), sum(yes) * sum(no))"),
        )
    )
    return {name: ScoreMetrics(*metrics) for name, *metrics in metrics_df.collect()}
