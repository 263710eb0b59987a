import os
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from platterwatch.sources.fleet import ParquetFleet
from tests import toy_fleet
from tests.background import BackgroundQueryRunner, QueryRun, start_spark


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run end-to-end query tests last, since their results are computed in the background."""
    items.sort(key=lambda item: item.get_closest_marker("query") is not None)


def _get_query_run(item: pytest.Item, request: pytest.FixtureRequest) -> QueryRun:
    def build_run(
        data: str, name: str = item.name.removeprefix("test_"), broadcasts: bool = True
    ) -> QueryRun:
        return QueryRun(name, request.getfixturevalue(data), broadcasts)

    marker = item.get_closest_marker("query")
    return build_run(*marker.args, **marker.kwargs)


@pytest.fixture(scope="session", autouse=True)
def background(
    request, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[BackgroundQueryRunner]:
    query_tests = [
        item for item in request.session.items if item.get_closest_marker("query")
    ]
    runs = [_get_query_run(item, request) for item in query_tests]
    with closing(
        BackgroundQueryRunner(runs, str(tmp_path_factory.mktemp("background")))
    ) as runner:
        yield runner


@pytest.fixture
def query_result(request, background: BackgroundQueryRunner) -> pa.Table:
    """Return the result of the query named in the test's marker, defaulting to the test's name."""
    return background.result(_get_query_run(request.node, request))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with start_spark(str(tmp_path_factory.mktemp("shared"))) as session:
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the provided sample dataset of about 200 disks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def toy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case dataset from `toy_fleet` and return its path."""
    return toy_fleet.write(
        tmp_path_factory.mktemp("toy-fleet"), toy_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset that is empty except for the tree ensemble and return its path."""
    trees = toy_fleet.generate_tables()["ensemble_trees"]
    return toy_fleet.write(
        tmp_path_factory.mktemp("empty-fleet"), {"ensemble_trees": trees}
    )


@pytest.fixture
def fleet(spark: SparkSession, toy_dir: str) -> ParquetFleet:
    return ParquetFleet(spark, toy_dir)


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for the duration of the test."""
    original_settings = []

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.append((name, spark.conf.get(name)))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings):
        spark.conf.set(name, value)
