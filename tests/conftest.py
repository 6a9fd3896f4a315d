"""Shared pytest fixtures for the Spark session and test archives."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from isohyet import sizing
from isohyet.session import build_session
from isohyet.sources.archive_folder import ArchiveFolder
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.tiny_archive import write_tiny_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def small_tasks(settings, monkeypatch):
    """Use small tasks and one shuffle partition so a few hundred rows count as a large input."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    with settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny(spark, tmp_path_factory):
    return ArchiveFolder(spark, write_tiny_archive(tmp_path_factory.mktemp("tiny")))
