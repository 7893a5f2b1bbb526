import pytest
from pyspark.sql import SparkSession
from tests.support import (
    SPLIT_SMALL_KEYS_CONF,
    settings,
    get_test_data_dir,
    write_bank_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Limit JIT compilation, since compile time dominates when running thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The test data spans a DST transition in this zone, which exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_bank_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def split_keys(spark):
    with settings(spark, SPLIT_SMALL_KEYS_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def bank_dir(request) -> str:
    """Parametrize a test over the sample tables and small tables containing ties and edge cases."""
    if request.param == "awkward":
        request.getfixturevalue("split_keys")
    return request.getfixturevalue(f"{request.param}_dir")
