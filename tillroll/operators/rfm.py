"""Recency, frequency and monetary value (RFM) measures and scores per customer.

Scores are assigned from a few quantile thresholds, which avoids a global sort or rank of the customer table.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    log1p,
    percentile,
    percentile_approx,
    when,
)

from tillroll.functions.aggregates import aggregate_to_rows, build_struct
from tillroll.functions.dates import days, full_days_between
from tillroll.functions.numbers import round_money
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources.scratch import checkpoint_table

CUSTOMER_COLUMNS = ("customer_id", "invoice_no", "invoice_date")
MEASURES = ("recency", "frequency", "monetary")
NUM_SCORE_BINS = 5

_RANKED_MEASURES = ("frequency", "monetary")
_TIE_STEPS = 1000


class RfmCheckError(ValueError):
    """Raised when a customer's recency, frequency or spend is outside the valid range for cleaned sales."""


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate first and last purchase time, distinct invoice count and unrounded spend per customer."""
    return sales.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        F.sum("line_revenue").alias("monetary"),
    )


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Collect a column's maximum timestamp and return it as a literal, which is null if ``df`` is empty."""
    return lit(df.agg(F.max(column).cast("string")).first()[0]).cast("timestamp_ntz")


def with_recency_and_tenure(totals: DataFrame, latest_ts: Column) -> DataFrame:
    """Add ``recency`` and ``tenure_days`` to customer totals, as of 24 hours after ``latest_ts``."""
    snapshot = latest_ts + days(1)
    return totals.withColumns(
        {
            "recency": full_days_between(col("last_purchase"), snapshot),
            "tenure_days": full_days_between(col("first_purchase"), snapshot),
        }
    )


def compute_current_rfm(totals: DataFrame) -> DataFrame:
    """Round spend, checkpoint the totals, and add recency and tenure based on the latest purchase overall."""
    totals = checkpoint_table(totals.withColumn("monetary", round_money("monetary")))
    return with_recency_and_tenure(totals, get_max_timestamp(totals, "last_purchase"))


def build_rfm_table(sales: DataFrame, snapshot: datetime | None = None) -> DataFrame:
    """Build one row per customer with RFM measures and tenure, checkpointing the totals for cheap reuse.

    If ``snapshot`` (in the shop's local time) is given, measures are computed as of then, ignoring later sales.
    """
    if snapshot is None:
        return compute_current_rfm(customer_totals(sales))
    as_of = lit(snapshot.isoformat()).cast("timestamp_ntz")
    totals = customer_totals(sales.filter(col("invoice_date") <= as_of))
    return with_recency_and_tenure(
        checkpoint_table(totals.withColumn("monetary", round_money("monetary"))),
        as_of - days(1),
    )


def with_log_features(customers: DataFrame) -> DataFrame:
    """Add ``log_<measure>`` columns to reduce skewness before clustering or model training."""
    return customers.withColumns(
        {f"log_{measure}": log1p(measure) for measure in MEASURES}
    )


@dataclass(frozen=True)
class ScoreThresholds:
    """Boundaries between the score bins of each measure.

    Recency thresholds are plain values, so equal recencies get the same score. Frequency and monetary
    thresholds add a customer id as a tie-breaker, so a very common value can still span several bins.
    """

    recency: list[float]
    frequency: list[tuple[float, int]]
    monetary: list[tuple[float, int]]


def _quantile_levels(num_bins: int) -> list[float]:
    return [step / num_bins for step in range(1, num_bins)]


def compute_exact_thresholds(
    customers: DataFrame, num_bins: int = NUM_SCORE_BINS
) -> ScoreThresholds:
    """Compute the thresholds that split a materialized customer table into ``num_bins`` equal-frequency bins."""
    quantiles = exact_quantiles(
        customers, MEASURES, _quantile_levels(num_bins), tie_break="customer_id"
    )
    rank_thresholds = {
        name: [(q.lower, q.lower_tie) for q in quantiles.get(name, [])]
        for name in _RANKED_MEASURES
    }
    return ScoreThresholds(
        recency=[round(q.value, 9) for q in quantiles.get("recency", [])],
        **rank_thresholds,
    )


def compute_approx_thresholds(
    customers: DataFrame, num_bins: int = NUM_SCORE_BINS, accuracy: int = 2000
) -> ScoreThresholds:
    """Estimate thresholds in two quantile sketch passes: one for the values, one for the tie-breaking customer ids.

    Recency has at most one distinct value per day, so its thresholds are exact at no extra cost.
    """
    levels = _quantile_levels(num_bins)
    stats = customers.agg(
        count("*").alias("customers"),
        F.min("customer_id").alias("first_id"),
        percentile("recency", levels).alias("recency"),
        *[
            percentile_approx(name, levels, accuracy).alias(name)
            for name in _RANKED_MEASURES
        ],
    ).first()
    if not stats.customers:
        return ScoreThresholds([], [], [])

    # Sketches store doubles, so use offsets from the minimum id to limit precision loss.
    id_offset = (col("customer_id").cast("decimal(20, 0)") - stats.first_id).cast(
        "double"
    )
    tie_levels = expr(
        f"array({', '.join(f'{step / _TIE_STEPS}D' for step in range(_TIE_STEPS + 1))})"
    )

    def build_tie_stats(name: str, value: float) -> Column:
        return build_struct(
            below=count_if(col(name) < value),
            equal=count_if(col(name) == value),
            offsets=percentile_approx(
                when(col(name) == value, id_offset), tie_levels, accuracy
            ),
        )

    tie_stats = customers.agg(
        *[
            array(*[build_tie_stats(name, value) for value in stats[name]]).alias(name)
            for name in _RANKED_MEASURES
        ]
    ).first()

    def get_cutoff_id(level: float, tie: Row) -> int:
        fraction = (level * (stats.customers - 1) + 1 - tie.below) / tie.equal
        return stats.first_id + int(
            tie.offsets[int(min(max(fraction, 0), 1) * _TIE_STEPS)]
        )

    rank_thresholds = {
        name: [
            (value, get_cutoff_id(level, tie))
            for value, level, tie in zip(stats[name], levels, tie_stats[name])
        ]
        for name in _RANKED_MEASURES
    }
    return ScoreThresholds(
        recency=[round(edge, 9) for edge in stats.recency], **rank_thresholds
    )


def _count_true(conditions: list[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _rank_score(measure: str, thresholds: list[tuple[float, int]]) -> Column:
    value = col(measure)
    id_col = col("customer_id")
    return 1 + _count_true(
        [
            (value > edge) | ((value == edge) & (id_col > edge_id))
            for edge, edge_id in thresholds
        ]
    )


def with_scores(
    customers: DataFrame, thresholds: ScoreThresholds | None = None
) -> DataFrame:
    """Add R, F and M scores (higher is better), their sum and concatenated code; thresholds default to exact."""
    thresholds = thresholds or compute_exact_thresholds(customers)
    scores = {
        "r_score": 1
        + _count_true([col("recency") <= edge for edge in thresholds.recency]),
        "f_score": _rank_score("frequency", thresholds.frequency),
        "m_score": _rank_score("monetary", thresholds.monetary),
    }
    return customers.withColumns(scores).withColumns(
        {
            "rfm_score": col("r_score") + col("f_score") + col("m_score"),
            "rfm_code": concat_ws("", *scores),
        }
    )


def customer_features(
    customers: DataFrame, num_bins: int = NUM_SCORE_BINS
) -> DataFrame:
    """Build the feature table from ``build_rfm_table`` output: measures, scores, log features and tenure."""
    return with_log_features(
        with_scores(customers, compute_exact_thresholds(customers, num_bins))
    ).select(
        "customer_id",
        *MEASURES,
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        "rfm_code",
        *[f"log_{measure}" for measure in MEASURES],
        "first_purchase",
        "tenure_days",
    )


def rfm_checks(customers: DataFrame) -> DataFrame:
    """Report each measure's min, max and number of customers that violate its validation rule."""
    rules = {
        "recency": col("recency") >= 0,
        "frequency": col("frequency") >= 1,
        "monetary": col("monetary") > 0,
    }
    checks = [
        build_struct(
            measure=measure,
            customers=count("*"),
            min_value=F.min(measure).cast("double"),
            max_value=F.max(measure).cast("double"),
            violations=count_if(~rule),
        )
        for measure, rule in rules.items()
    ]
    return aggregate_to_rows(customers, checks)


def validate_rfm(customers: DataFrame) -> DataFrame:
    """Return ``customers`` unchanged, or raise ``RfmCheckError`` if any validation rule fails."""
    failed_checks = rfm_checks(customers).filter(col("violations") > 0).collect()
    if failed_checks:
        raise RfmCheckError(
            ", ".join(
                f"{row.violations} with impossible {row.measure}"
                for row in failed_checks
            )
        )
    return customers
