"""Tests for exact quantiles and running totals against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from tests.support import to_sorted_pandas, create_spark_df
from tillroll.operators import quantiles
from tillroll.operators.ordering import grouped_median, with_running_totals
from tillroll.operators.quantiles import exact_quantiles

QUANTILE_LEVELS = [0, 0.2, 0.25, 0.5, 0.6, 0.99, 1]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, size = np.random.default_rng(1), 5003
    samples = pd.DataFrame(
        {
            "cents": rng.lognormal(1, 1, size).round(2),
            "signed": rng.normal(0, 1e6, size),
            "narrow": 1 + rng.random(size) * 1e-12,
            "tiny": rng.random(size) * 1e-200,
            "mostly_equal": np.where(rng.random(size) < 0.7, 3.0, rng.random(size) * 6),
            "constant": np.full(size, 2.5),
        }
    )
    actual = exact_quantiles(
        create_spark_df(spark, samples), list(samples), QUANTILE_LEVELS
    )
    for name, values in samples.items():
        assert [q.lower for q in actual[name]] == list(
            np.quantile(values, QUANTILE_LEVELS, method="lower")
        )
        assert [q.value for q in actual[name]] == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-12, abs=0
        )


def test_quantiles_apply_weights_and_skip_missing_values(spark):
    df = spark.sql(
        "VALUES (1d, 3, NULL), (5d, 1, NULL), (NULL, 9, NULL), (double('nan'), 9, NULL) t(x, n, blank)"
    )
    actual = exact_quantiles(df, ["x", "blank"], [0.5, 0.75], weight="n")
    assert [q.value for q in actual["x"]] == [1.0, 2.0]
    assert actual["x"][1].clipped_at(3.0) == 1.5
    assert "blank" not in actual


def test_assign_cells_emits_each_value_once_with_multiple_search_ranges(spark):
    df = spark.range(100).selectExpr("id AS x", "0L AS _tie", "1 AS _weight")
    assignments = to_sorted_pandas(
        quantiles._assign_cells(
            df,
            [
                quantiles._RankRange("x", low, low + 4, total=100)
                for low in (10.0, 50.0)
            ],
        )
    )
    assert len(assignments) == 100
    assert assignments.groupby("span")["value"].agg(
        ["min", "max"]
    ).to_numpy().tolist() == [[10, 14], [50, 54]]


def test_tie_break_selects_exact_row_among_equal_values(spark):
    rng = np.random.default_rng(2)
    ids = np.concatenate(
        [rng.integers(-(2**63), 2**63 - 1, 500), 2**62 + np.arange(2500)]
    )
    rows = pd.DataFrame({"value": rng.integers(1, 3, len(ids)), "id": ids})
    actual = exact_quantiles(
        create_spark_df(spark, rows), ["value"], QUANTILE_LEVELS, tie_break="id"
    )["value"]
    sorted_ids = rows.sort_values(["value", "id"])["id"].tolist()
    assert [q.lower_tie for q in actual] == [
        sorted_ids[math.floor(level * (len(ids) - 1))] for level in QUANTILE_LEVELS
    ]


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_accumulate_across_partitions(spark, many_slices, by):
    rng = np.random.default_rng(3)
    groups = rng.choice(["hot"] * 8 + ["b", "c"], 600)
    rows = pd.DataFrame(
        {"group": groups, "key": rng.permutation(600), "x": rng.integers(0, 9, 600)}
    )
    actual = to_sorted_pandas(
        with_running_totals(
            create_spark_df(spark, rows), [desc("key")], {"x": col("x")}, by
        ),
        "key",
    )
    amounts = actual.iloc[::-1].groupby(by or (lambda _: 0))["x"]
    assert len(actual) == len(rows)
    assert actual["x_so_far"].equals(amounts.cumsum().sort_index())
    assert actual["x_total"].equals(amounts.transform("sum").sort_index())


def test_grouped_median_interpolates_from_value_counts(spark, many_slices):
    counts_df = spark.sql(
        "VALUES ('even', 1d, 2L), ('even', 4d, 1L), ('even', 9d, 1L), ('odd', 1d, 1L), ('odd', 7d, 2L),"
        " ('lone', 3d, 1L) t(arm, value, rows)"
    )
    actual = {
        row.arm: (row.size, row.median)
        for row in grouped_median(counts_df, ["arm"]).collect()
    }
    assert actual == {"even": (4, 2.5), "odd": (3, 7.0), "lone": (1, 3.0)}
