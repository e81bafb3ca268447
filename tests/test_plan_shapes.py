"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tillroll.operators.ordering import with_running_totals
from tillroll.plans import anomalies, churn, cleaning, exploration, segmentation


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_credit_note_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "StringStartsWith(invoice_no,C)" in plan_of(
        cleaning.return_lines(spark, sample_dir)
    )


def test_daily_revenue_prunes_columns_and_applies_price_fence_without_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(exploration.daily_revenue(spark, sample_dir))
    assert (
        "struct<sale_date:date,unit_price:double,is_guest:int,quantity:bigint>" in plan
    )
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "Join" not in plan


def test_customers_are_scored_without_a_shuffle(spark, sample_dir, plan_of):
    assert (
        count_plan_nodes(
            plan_of(churn.churn_training_set(spark, sample_dir)), "Exchange"
        )
        == 0
    )


def test_series_windows_share_one_shuffle_and_avoid_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(anomalies.product_anomalies(spark, sample_dir))
    assert count_plan_nodes(plan, "Exchange") == 2
    assert not re.search("SinglePartition|Python|Pandas", plan)


def test_segment_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 15, Partial",
        plan_of(segmentation.segment_top_products(spark, sample_dir)),
    )


def test_running_totals_balance_skewed_group_across_partitions(spark, many_slices):
    skewed_df = spark.range(30_000).withColumn("group", least(col("id") % 10, lit(1)))
    totals_df = with_running_totals(skewed_df, ["id"], {"rows": lit(1)}, by=["group"])
    partition_counts_df = (
        totals_df.where(col("rows_so_far") > 0).groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 14_000
