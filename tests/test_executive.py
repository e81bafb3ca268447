"""End-to-end test of the executive report pipeline."""

import pytest

from tests.support import Line, expected, to_sorted_pandas, write_tables
from tillroll.operators.churn import Boosting, ChurnModel
from tillroll.operators.segments import SegmentModel
from tillroll.plans.executive import executive_report
from tillroll.sources.outputs import OutputFolder


def report_text(output_dir) -> str:
    (path,) = (output_dir / "report_text").glob("part-*")
    return path.read_text(encoding="utf-8")


def test_report_matches_stage_outputs_and_rerun_overwrites_them(
    spark, odd_dir, tmp_path
):
    output = OutputFolder(spark, str(tmp_path / "out"))
    summary = executive_report(spark, odd_dir, output.root, Boosting(trees=3)).first()

    expected_metrics = {
        **expected(odd_dir, "sales_overview").iloc[0],
        **expected(odd_dir, "home_market_test").iloc[0],
    }
    common_columns = expected_metrics.keys() & summary.asDict().keys()
    assert len(common_columns) == 12
    assert {name: summary[name] for name in common_columns} == pytest.approx(
        {name: expected_metrics[name] for name in common_columns}
    )
    forecast = to_sorted_pandas(output.read("forecast/revenue_forecast"), "month_start")
    assert summary.next_quarter_revenue == pytest.approx(forecast["forecast"][3:].sum())
    assert summary.forecast_mae == pytest.approx(
        (forecast["actual"] - forecast["forecast"]).abs().mean()
    )
    assert (
        summary.customers
        == to_sorted_pandas(output.read("segmentation/segment_summary"))[
            "customers"
        ].sum()
    )
    assert summary.chosen_k == len(
        SegmentModel.load(output.child("segmentation/model")).centres
    )
    assert summary.anomalous_days == output.read("anomalies/anomalous_days").count()
    assert summary.top_churn_feature == "log_recency"
    assert f"{summary.total_revenue:,.2f}" in report_text(tmp_path / "out")
    assert to_sorted_pandas(output.read("report"))["section_no"].nunique() == 8

    single_sale_dir = write_tables(tmp_path / "one sale", invoice_lines=[Line()] * 2)
    summary = executive_report(spark, single_sale_dir, output.root).first()
    assert {
        name: value for name, value in summary.asDict().items() if value is not None
    } == {
        **dict.fromkeys(["total_revenue", "avg_monthly_revenue", "home_median"], 2.0),
        **dict.fromkeys(["median_basket_value", "mean_basket_value"], 2.0),
        "peak_month": Line().invoice_date.date(),
        "median_unique_skus": 1.0,
        "customers": 1,
    }
    assert ChurnModel.load(output.child("churn/model")).trees is None
    assert "not available" in report_text(tmp_path / "out")
