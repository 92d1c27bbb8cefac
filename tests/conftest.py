import os

import pytest

from tellerline import build_session
from tellerline.session import configured
from tellerline.settings import (
    MIN_SETTLEMENT_LEGS,
    MIN_SLICE_ROWS,
    REPLAY_ROWS_PER_PARTITION,
)
from tests.awkward_bank import write_edge_case_bank

# Low thresholds so the edge-case dataset exercises large-scale code paths: key splitting, multiple passes and three batches.
LARGE_BANK_SETTINGS = {
    MIN_SLICE_ROWS.name: 20,
    MIN_SETTLEMENT_LEGS.name: 20,
    REPLAY_ROWS_PER_PARTITION.name: 200,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_bank():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory):
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def finely_divided(spark):
    with configured(spark, LARGE_BANK_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def bank(request):
    """Provide the sample dataset with default settings, then the edge-case dataset with ``LARGE_BANK_SETTINGS``."""
    if request.param == "awkward":
        request.getfixturevalue("finely_divided")
    return request.getfixturevalue(f"{request.param}_bank")
