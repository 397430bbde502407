import os
from pathlib import Path

import pytest

from dunlin.session import build_session
from tests.messy import generate_messy_tables
from tests.support import LARGE_DATA_CONF, override_spark_conf, write_tables


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch any step that applies the session time zone to the logs' local timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("dunlin tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
