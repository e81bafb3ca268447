"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables
from tillroll.session import build_session
from tillroll.sources.batches import BatchTable


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST transitions at midnight; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so shuffles keep all their partitions, as they would on large datasets."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that injects a one-time failure right after a given batch is written to a table."""

    def inject_failure(table_name: str, failing_batch_id: int) -> None:
        original_write = BatchTable.write

        def write_then_fail(self, batch_id, df):
            result = original_write(self, batch_id, df)
            if self.path.endswith(f"/{table_name}") and batch_id == failing_batch_id:
                monkeypatch.undo()
                raise OSError("stopped for the test")
            return result

        monkeypatch.setattr(BatchTable, "write", write_then_fail)

    return inject_failure
