import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tapewick.operators.series import MAX_BLOCK_ROWS
from tapewick.session import MAX_BROADCAST_ROWS, build_session, overridden
from tests import odd_market

_SPARK_CONF = {
    # Use four cores and retry failed tasks once, to mimic task retries on a cluster.
    "spark.master": "local[4,2]",
    "spark.driver.memory": "4g",
    # Inputs are small, so JVM startup time matters more than peak throughput.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}

# Force small inputs through the large-data code paths. The unusual time zone checks that results
# do not depend on the session time zone.
_STRESS_CONF = {
    MAX_BLOCK_ROWS: "40",
    MAX_BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("tests", _SPARK_CONF)


@pytest.fixture
def strained(spark) -> Iterator[SparkSession]:
    with overridden(spark, _STRESS_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_market.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Return the path to the sample, edge-case (with the stress config) or empty dataset."""
    if request.param == "odd":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
