import os

import pytest

from rxweave.runtime import build_session
from tests.odd_rows import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # The test data is too small to benefit from large memory pages.
        "spark.buffer.pageSize": "1m",
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def datasets():
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return data_dir


@pytest.fixture(scope="session")
def medium_data(datasets):
    """Path to a dataset with enough prescriptions for statistical assertions."""
    return os.path.join(datasets, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(datasets, tmp_path_factory):
    """Path to the smallest dataset extended with the edge-case rows from `tests.odd_rows`."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(os.path.join(datasets, "sf0.001"), data_dir)
    return str(data_dir)
