import os
from pathlib import Path

import pytest

from hardwood.session import build_session, default_settings
from hardwood.sources import storage
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, write_landing_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--seed", default=0, type=int, help="the seed of the made-up awkward tables"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hardwood-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Many short jobs end before the JVM's optimising compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC with daylight saving; no result should depend on it.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(request, spark, tmp_path_factory) -> str:
    tables = generate_edge_case_tables(request.config.getoption("--seed", 0))
    return write_landing_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def either_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark):
    with default_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def staged_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every scratch table the test materializes."""
    plans = []
    original_materialize = storage.materialize_as_table

    def capture_plan_and_materialize(df, path):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_materialize(df, path)

    monkeypatch.setattr(storage, "materialize_as_table", capture_plan_and_materialize)
    return plans
