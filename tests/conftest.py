import os
from pathlib import Path

import pytest

from tests import messy
from tests.helpers import write_tables
from viewledger.operators import lookup
from viewledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once, as a cluster would, so that tests can inject task failures.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # The default heap leaves little headroom for a session that runs thousands of queries.
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths by disabling automatic broadcast joins and lowering the hot-key limits."""
    monkeypatch.setattr(lookup, "SLICE_ROWS", 2)
    monkeypatch.setattr(lookup, "MAX_HOT_KEYS", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic tables, large enough for model evaluation."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return a directory of tables made up mostly of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, messy and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "messy"])
def filled_dir(request):
    """Like `data_dir`, but for jobs that require non-empty input."""
    return request.getfixturevalue(f"{request.param}_dir")
