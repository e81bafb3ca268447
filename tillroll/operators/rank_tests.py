"""Mann-Whitney U test for many samples at once, computed from value counts instead of pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from tillroll.functions.numbers import two_sided_p
from tillroll.operators.ordering import with_running_totals
from tillroll.sources.scratch import checkpoint_table

SIGNIFICANCE_LEVEL = 0.05


def value_counts(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``rows`` per group, ``arm`` and ``value``, and checkpoint the result."""
    return checkpoint_table(
        samples.groupBy(*by, "arm", "value").agg(count("*").alias("rows"))
    )


def mann_whitney(
    counts: DataFrame,
    baseline: str,
    by: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test each arm in the output of ``value_counts`` against the ``baseline`` arm of its group.

    Returns one row per group and non-baseline arm. ``u_statistic`` counts the pairs in which the arm's value
    is larger, with ties counted as half, and ``effect_size`` is their share of all pairs. ``p_value`` is
    two-sided, using the normal approximation with tie and continuity corrections. All three are null if the
    baseline is empty; the p-value is also null when all values are equal.
    """
    row_count = col("rows")
    is_baseline = col("arm") == baseline
    baseline_count = when(is_baseline, row_count).otherwise(0)
    ranked = with_running_totals(
        counts.withColumn(
            "tied", F.sum(baseline_count).over(Window.partitionBy(*by, "value"))
        ),
        ["value"],
        {"baseline": baseline_count, "baseline_cubes": F.pow(baseline_count, 3)},
        by,
    )
    ties = col("tied")
    arm_stats = (
        ranked.filter(~is_baseline)
        .groupBy(*by, "arm")
        .agg(
            F.max("baseline_total").alias("n_baseline"),
            F.sum(row_count).alias("n_arm"),
            F.sum(row_count * (col("baseline_so_far") - ties / 2)).alias("wins"),
            F.max(row_count + ties).alias("largest_tie"),
            # Pooled tie correction: the baseline's cubed tie counts, adjusted for the values present in this arm.
            (
                F.max("baseline_cubes_total")
                + F.sum(F.pow(row_count + ties, 3) - F.pow(ties, 3))
            ).alias("cubes"),
        )
    )
    n_pairs = col("n_baseline").cast("double") * col("n_arm")
    n_total = (col("n_baseline") + col("n_arm")).cast("double")
    variance = (
        n_pairs / 12 * (F.pow(n_total, 3) - col("cubes")) / (n_total * (n_total - 1))
    )
    is_testable = (n_pairs > 0) & (col("largest_tie") < n_total)
    z = when(
        is_testable, try_divide(F.abs(col("wins") - n_pairs / 2) - 0.5, sqrt(variance))
    )
    return (
        arm_stats.withColumn("z", z)
        .withColumn("p", two_sided_p(col("z")))
        .select(
            *by,
            "arm",
            "n_baseline",
            "n_arm",
            when(n_pairs > 0, col("wins")).alias("u_statistic"),
            try_divide("wins", n_pairs).alias("effect_size"),
            F.round("p", 6).alias("p_value"),
            (col("p") < alpha).alias("significant"),
        )
    )
