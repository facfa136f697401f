"""Shared Spark session and table fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.settings import CLUSTER_LIKE_CONF, changed_settings
from tests.support.tables import make_messy_rows, write_tables

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Force large-scale code paths on small inputs: no broadcasts, many partitions and hot keys."""
    with changed_settings(spark, CLUSTER_LIKE_CONF):
        yield


def require_sample_tables(name):
    """Return the path to a sample dataset, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_tables():
    return require_sample_tables("sf0.001")


@pytest.fixture(scope="session")
def larger_tables():
    return require_sample_tables("sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_rows(seed=7))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def tables(request):
    """Parametrize a test over the datasets. The messy dataset also uses cluster-like settings."""
    if request.param == "messy":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(f"{request.param}_tables")
