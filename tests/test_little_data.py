"""Tests that approximate and model-based jobs handle empty input tables without failing."""

from concurrent.futures import ThreadPoolExecutor

from tillroll.check_sql import list_statement_names
from tillroll.cli import find_jobs


def test_jobs_without_reference_sql_handle_empty_tables(spark, empty_dir):
    jobs = {
        name: job
        for name, job in find_jobs().items()
        if name not in list_statement_names() and "csv" not in name
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        row_counts = dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark, empty_dir).collect()), jobs.values()
                ),
            )
        )
    assert {name: count for name, count in row_counts.items() if count} == {
        "approx_price_fence": 1,
        "executive_report": 1,
    }
