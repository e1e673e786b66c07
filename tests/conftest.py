import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_with_edge_cases
from tests.random_rows import write_random_rows
from tillstar.session import build_session, changed_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(changed_settings(spark, conf))


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths on small inputs: no broadcasts, salted joins, many partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "as if large"])
def any_size(request: pytest.FixtureRequest) -> None:
    if request.param != "small":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_sample(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The sf0.01 sample plus edge-case rows for every boundary condition the jobs handle."""
    sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return write_with_edge_cases(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def random_sample(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_random_rows(tmp_path_factory.mktemp("random"), seed=1)
