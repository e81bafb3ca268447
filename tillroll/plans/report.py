"""Build the management report: metrics and findings by section, as a table and as text.

The report is assembled from the stages' summary tables, each of which has a small, fixed number of rows.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillroll.operators.churn import OUTREACH_THRESHOLD
from tillroll.operators.history import CHURN_DAYS
from tillroll.sources import files
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.tables import create_small_dataframe

SEGMENT_ADVICE = {
    "Champions": "reward them and let them see new ranges first",
    "Loyal Customers": "offer them the better version of what they buy",
    "Potential Loyalists": "give them a reason to come back soon",
    "At Risk": "send a win-back offer that expires",
    "Hibernating": "try once more, then stop mailing",
}

_AMOUNT = "{:,.2f}"
_COUNT = "{:,.0f}"
_PERCENT = "{:.1f}%"
_SCORE = "{:.4f}"
_MAX_ACCEPTABLE_MAPE = 15

Tables = Mapping[str, DataFrame]


class ReportEntry(NamedTuple):
    """One line of the report; ``value`` holds its numeric value, if any."""

    metric: str
    value: float | None
    text: str


def _numeric_entry(metric: str, value: float | None, fmt: str) -> ReportEntry:
    return (
        _text_entry(metric, None)
        if value is None
        else ReportEntry(metric, float(value), fmt.format(value))
    )


def _text_entry(metric: str, text: object) -> ReportEntry:
    return ReportEntry(metric, None, "not available" if text is None else str(text))


def _build_data_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    start_date, end_date = (
        tables["daily_revenue"].agg(F.min("sale_date"), F.max("sale_date")).first()
    )
    raw_count, clean_count = (
        tables["cleaning_audit"].agg(F.max("rows_in"), F.min("rows_out")).first()
    )
    yield _text_entry("Period", start_date and f"{start_date} to {end_date}")
    yield _numeric_entry("Ledger lines", raw_count, _COUNT)
    yield _numeric_entry("Cleaned sales lines", clean_count, _COUNT)
    yield _numeric_entry("Customers", headline.customers, _COUNT)


def _build_revenue_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    yield _numeric_entry("Total revenue", headline.total_revenue, _AMOUNT)
    yield _numeric_entry("Mean monthly revenue", headline.avg_monthly_revenue, _AMOUNT)
    yield _text_entry(
        "Peak month", headline.peak_month and f"{headline.peak_month:%Y-%m}"
    )
    yield _numeric_entry(
        "Growth on the previous year", headline.yoy_growth_pct, _PERCENT
    )
    yield _numeric_entry("Median basket value", headline.median_basket_value, _AMOUNT)
    yield _numeric_entry("Mean basket value", headline.mean_basket_value, _AMOUNT)
    yield _numeric_entry(
        "Median products per basket", headline.median_unique_skus, _COUNT
    )
    yield _numeric_entry("Mean monthly return rate", headline.avg_return_rate, _PERCENT)
    if headline.total_revenue:
        q4_revenue = (
            tables["monthly_features"]
            .agg(F.sum(col("revenue") * col("is_q4")))
            .first()[0]
        )
        q4_share = q4_revenue / headline.total_revenue
        advice = (
            "have stock and campaigns ready by October"
            if q4_share > 0.3
            else "no early build-up is needed"
        )
        yield _text_entry(
            "Finding", f"The fourth quarter brings {q4_share:.0%} of revenue; {advice}."
        )


def _build_segments_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    yield _numeric_entry("Clusters", headline.chosen_k, _COUNT)
    for row in tables["segment_summary"].orderBy(desc("revenue")).collect():
        yield _numeric_entry(
            f"{row.segment}: customers",
            row.customers,
            f"{_COUNT} ({row.customer_pct:.1f}%)",
        )
        yield _numeric_entry(
            f"{row.segment}: revenue",
            row.revenue,
            f"{_AMOUNT} ({row.revenue_pct:.1f}%)",
        )
        yield _text_entry(
            f"{row.segment}: action", SEGMENT_ADVICE.get(row.segment, "review by hand")
        )


def _build_forecast_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    yield _numeric_entry(
        "AIC of the held-out fit", tables["forecast_accuracy"].first().aic, _AMOUNT
    )
    yield _numeric_entry("Held-out RMSE", headline.forecast_rmse, _AMOUNT)
    yield _numeric_entry("Held-out MAE", headline.forecast_mae, _AMOUNT)
    yield _numeric_entry("Held-out MAPE", headline.forecast_mape, _PERCENT)
    for row in (
        tables["revenue_forecast"]
        .filter(col("phase") == "future")
        .orderBy("month_start")
        .collect()
    ):
        bounds = f"(95%: {row.lower_bound:,.0f} to {row.upper_bound:,.0f})"
        yield _numeric_entry(
            f"Forecast for {row.month_start:%Y-%m}", row.forecast, f"{_AMOUNT} {bounds}"
        )
    yield _numeric_entry("Next quarter", headline.next_quarter_revenue, _AMOUNT)
    if headline.forecast_mape is not None:
        accuracy_text = (
            "came close"
            if headline.forecast_mape <= _MAX_ACCEPTABLE_MAPE
            else "was far off"
        )
        yield _text_entry(
            "Finding",
            f"The model {accuracy_text} on held-out months; plan stock and cash by its bounds.",
        )


def _build_churn_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    yield _numeric_entry(
        "Share of customers churned", tables["churn_rate"].first().churn_rate, "{:.1%}"
    )
    yield _numeric_entry("Cross-validated AUC", headline.cv_auc_mean, _SCORE)
    yield _numeric_entry(
        "Its deviation over folds",
        tables["cross_validation"].agg(F.max("auc_std")).first()[0],
        _SCORE,
    )
    yield _numeric_entry("Test AUC", headline.test_auc, _SCORE)
    for row in (
        tables["feature_importance"]
        .filter("in_report")
        .orderBy("importance_rank")
        .collect()
    ):
        yield _numeric_entry(f"Importance of {row.feature}", row.importance, _SCORE)
    if headline.top_churn_feature:
        advice = f"contact customers who score above {OUTREACH_THRESHOLD}"
        yield _text_entry(
            "Finding", f"{headline.top_churn_feature} says most about churn; {advice}."
        )


def _build_markets_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    finding = tables["finding"].first()
    yield _numeric_entry("Median basket at home", headline.home_median, _AMOUNT)
    yield _numeric_entry("Median basket abroad", headline.other_median, _AMOUNT)
    yield _numeric_entry("Mann-Whitney p-value", headline.p_value, "{:.6f}")
    yield _text_entry("Conclusion", finding.conclusion)
    yield _text_entry("Finding", f"{finding.finding} {finding.recommendation}")


def _build_anomalies_section(headline: Row, tables: Tables) -> Iterator[ReportEntry]:
    yield _numeric_entry("Abnormal days", headline.anomalous_days, _COUNT)
    top_anomaly = (
        tables["anomalous_days"].orderBy(F.abs("residual").desc(), "sale_date").first()
    )
    if top_anomaly:
        residual_text = f"{top_anomaly.residual:+,.0f} against a normal day"
        yield _text_entry(
            "Finding",
            f"Look into {top_anomaly.sale_date} first: {top_anomaly.anomaly_type}, {residual_text}.",
        )


_SECTION_BUILDERS = {
    "Data": _build_data_section,
    "Revenue": _build_revenue_section,
    "Customer segments": _build_segments_section,
    "Revenue forecast": _build_forecast_section,
    "Churn": _build_churn_section,
    "Home and foreign baskets": _build_markets_section,
    "Abnormal days": _build_anomalies_section,
}
_CAVEATS = [
    _text_entry(
        "Guests",
        "Revenue and customer figures leave guest checkouts out; returns include them.",
    ),
    _text_entry(
        "Churn",
        f"The label is {CHURN_DAYS} days of silence and recency is a feature, so the AUC flatters.",
    ),
    _text_entry(
        "Forecast",
        "The model expects the yearly pattern to hold; it cannot foresee a new range or market.",
    ),
]


def write_report(headline: DataFrame, tables: Tables, out: OutputFolder) -> DataFrame:
    """Write the report to the ``report`` table and to a single human-readable text file in ``report_text``."""
    metrics = headline.first()
    sections = {
        title: list(build_section(metrics, tables))
        for title, build_section in _SECTION_BUILDERS.items()
    }
    rows, lines = [], ["SALES AND CUSTOMER REPORT"]
    for section_no, (title, entries) in enumerate(
        {**sections, "Caveats": _CAVEATS}.items(), start=1
    ):
        rows += [
            (section_no, title, line_no, *entry)
            for line_no, entry in enumerate(entries, start=1)
        ]
        lines += [
            "",
            f"{section_no}. {title}",
            *[f"   {entry.metric:<34} {entry.text}" for entry in entries],
        ]
    text_df = create_small_dataframe(out.spark, [("\n".join(lines),)], "text string")
    files.replacing(text_df, out.path("report_text"), "text").save()
    schema = "section_no int, section string, line_no int, metric string, value double, text string"
    return out.write("report", create_small_dataframe(out.spark, rows, schema))
