import contextlib
import os

import pytest
from hypothesis import HealthCheck, Phase, settings

pytest.register_assert_rewrite("tests.support")

# Each example runs a Spark job, so generate only a few, each with a full table of values.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="which folder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from scopesift.session import build_session

    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Test jobs are tiny and run faster with a small young generation that reuses the same memory.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn384m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a fractional-hour UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Start Spark outside the repository so Python workers can't import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    from tests.awkward import make_edge_case_tables
    from tests.support import write_tables

    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)
