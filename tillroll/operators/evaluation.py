"""Exact binary classification metrics for a 0/1 ``churned`` label. Scores are never binned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    try_divide,
    zeroifnull,
)

from tillroll.functions.aggregates import aggregate_to_rows, build_struct
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.ordering import with_running_totals
from tillroll.sources.tables import create_small_dataframe


def _count_by_threshold(
    scored: DataFrame, score_column: str, group_columns: Sequence[str]
) -> DataFrame:
    """Count churned and retained customers at each distinct score, at or above it, and in total."""
    counts = (
        scored.filter(col(score_column).isNotNull())
        .groupBy(*group_columns, col(score_column).alias("threshold"))
        .agg(
            F.sum("churned").alias("churners"),
            F.sum(1 - col("churned")).alias("stayers"),
        )
    )
    return with_running_totals(
        counts,
        [desc("threshold")],
        {c: col(c) for c in ("churners", "stayers")},
        group_columns,
    )


def roc_curve(scored: DataFrame, score_column: str) -> DataFrame:
    """Compute true and false positive rates, using each distinct score as an inclusive threshold."""
    return _count_by_threshold(scored, score_column, ()).select(
        "threshold",
        col("churners_so_far").alias("true_positives"),
        col("stayers_so_far").alias("false_positives"),
        try_divide("churners_so_far", "churners_total").alias("tpr"),
        try_divide("stayers_so_far", "stayers_total").alias("fpr"),
    )


def area_under_roc(
    scored: DataFrame, score_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group as the fraction of correctly ranked churned/retained pairs; ties count half."""
    concordant_pairs = F.sum(
        col("stayers") * (col("churners_so_far") - col("churners") / 2)
    )
    positives = sum_or_zero("churners")
    negatives = sum_or_zero("stayers")
    return (
        _count_by_threshold(scored, score_column, group_columns)
        .groupBy(*group_columns)
        .agg(
            positives.alias("churners"),
            negatives.alias("stayers"),
            try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def feature_auc(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC of each feature; an AUC below 0.5 means low values indicate churn."""
    feature_values = examples.unpivot("churned", list(features), "feature", "value")
    feature_names = create_small_dataframe(
        examples.sparkSession, [(name,) for name in features], "feature string"
    )
    auc_by_feature = feature_names.join(
        area_under_roc(feature_values, "value", ["feature"]), "feature", "left"
    )
    return auc_by_feature.fillna(0, ["churners", "stayers"])


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def classification_report(examples: DataFrame, predicts_churn: Column) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    churned = col("churned") == 1
    class_conditions = {
        "churned": (churned, predicts_churn),
        "stayed": (~churned, ~predicts_churn),
    }
    class_aggregates = [
        build_struct(
            class_name=name,
            support=count_if(is_actual),
            predicted=count_if(is_predicted),
            correct=count_if(is_actual & is_predicted),
            accuracy=_safe_divide(count_if(is_actual == is_predicted), count("*")),
        )
        for name, (is_actual, is_predicted) in class_conditions.items()
    ]
    support = col("support")
    predicted = col("predicted")
    correct = col("correct")
    metrics = {
        "precision_score": _safe_divide(correct, predicted),
        "recall_score": _safe_divide(correct, support),
        "f1_score": _safe_divide(2 * correct, predicted + support),
    }
    class_stats = aggregate_to_rows(examples, class_aggregates)
    # Each class contributes to three rows: its own, the macro average and the support-weighted average.
    weights = create_map(
        col("class_name"), lit(1), lit("macro"), lit(1), lit("weighted"), support
    )
    weight = col("weight")
    return (
        class_stats.select(
            explode(weights).alias("class_name", "weight"),
            support,
            predicted,
            correct,
            "accuracy",
        )
        .groupBy("class_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("support", "predicted", "correct")],
            *[
                _safe_divide(F.sum(metric * weight), F.sum(weight)).alias(name)
                for name, metric in metrics.items()
            ],
            F.max("accuracy").alias("accuracy"),
        )
    )
