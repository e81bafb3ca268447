"""Tests for the command-line interface."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.support import Line, assert_matches_sql, write_tables
from tillroll import cli


def run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_help_lists_only_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ("executive_report", "clean_csv_folder", "stream_daily_revenue")
    )
    assert not any(name in help_text for name in ("read_sales", "run_cleaning"))


def test_single_output_job_writes_result_under_job_name(spark, sample_dir, tmp_path):
    cli.run(
        spark,
        cli.build_parser().parse_args(["return_lines", sample_dir, str(tmp_path)]),
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "return_lines")), sample_dir, "return_lines"
    )


def test_files_per_batch_option_controls_micro_batch_size(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text(
            "1,A,MUG,2,2024-01-01 12:00:00,1.5,7,Norhavn\n"
        )
    args = [
        "ingest_csv_folder",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "--files-per-batch",
        "1",
    ]
    cli.run(spark, cli.build_parser().parse_args(args))
    assert sorted(
        row.batch_id
        for row in spark.read.parquet(str(tmp_path / "out/invoice_lines")).collect()
    ) == [0, 1]


@pytest.mark.parametrize("name", ["churn_folds", "rfm_standardised"])
def test_multi_output_job_writes_main_result(spark, sample_dir, tmp_path, name):
    run_cli(spark, name, sample_dir, tmp_path)
    assert_matches_sql(spark.read.parquet(str(tmp_path / name)), sample_dir, name)


def test_all_job_parameters_resolve_from_cli_options():
    parser = cli.build_parser()
    for name, job in cli.find_jobs().items():
        options = parser.parse_args([name, "in", "out"])
        assert [
            cli._resolve_argument(parameter, options)
            for parameter in cli._get_parameter_names(job)[1:]
        ]


def test_jobs_match_sql_using_stored_sales_without_ledger(spark, odd_dir, tmp_path):
    def assert_job_matches_sql(name: str) -> None:
        result_df = run_cli(
            spark,
            name,
            tmp_path / "no ledger",
            tmp_path / name,
            "--sales-dir",
            tmp_path / "cleaned",
        )
        assert_matches_sql(result_df, odd_dir, name)

    run_cli(spark, "clean_sales", odd_dir, tmp_path / "cleaned")
    assert list((tmp_path / "cleaned/sales/is_guest=0").glob("month_start=*"))
    job_names = """sales_with_guests guest_share_by_month hourly_sales daily_revenue top_products monthly_return_rate
        return_delays activity_heatmap customer_features frequent_itemsets market_baskets"""
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(assert_job_matches_sql, job_names.split()))


def test_threshold_and_snapshot_options_are_passed_to_job(spark, tmp_path):
    price_by_day = {1: 0.5, 2: 2.0, 3: 2.0, 4: 2.0, 5: 10.0, 20: 4.0}
    lines = [
        Line(str(day), invoice_date=datetime(2024, 1, day), unit_price=price)
        for day, price in price_by_day.items()
    ]
    data_dir = write_tables(tmp_path / "in", invoice_lines=lines)
    options = [
        "--min-price",
        1,
        "--fence-multiplier",
        0.5,
        "--snapshot",
        "2024-01-10",
        "--scores",
        3,
    ]
    (row,) = run_cli(
        spark, "customer_features", data_dir, tmp_path / "out", *options
    ).collect()
    assert (row.recency, row.frequency, row.monetary, row.r_score, row.tenure_days) == (
        5,
        4,
        11.0,
        3,
        8,
    )
    assert (
        run_cli(spark, "churn_folds", data_dir, tmp_path / "out", "--churn-days", 0)
        .first()
        .churned
        == 1
    )
