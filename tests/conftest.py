import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone far from New York and UTC to expose time zone dependencies."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        # The remaining settings only reduce overhead for the many small jobs in a test run.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset with about 60 symbols and 60 accounts."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write small edge-case tables with many nulls, ties, duplicates and conflicting records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
