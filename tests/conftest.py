"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dockcast.session import build_session
from dockcast.sources.topics import FolderTopic
from dockcast.streaming.runner import Run
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with DST and a half-hour offset, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # On a local disk, the default checkpoint manager spawns several processes per rename.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to the sample tables, which are large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to edge-case tables with nulls, duplicates, extreme values and malformed payloads."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def station_topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "station-topic")).create(spark)


@pytest.fixture
def weather_topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(str(tmp_path / "weather-topic")).create(spark)


@pytest.fixture
def run(tmp_path) -> Run:
    """A run that stops after the backlog. Reusing it restarts the job from its checkpoint."""
    return Run(str(tmp_path / "progress"))


@pytest.fixture
def output(tmp_path) -> str:
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "results" / "output")
