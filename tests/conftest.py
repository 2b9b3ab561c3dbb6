import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordertide.session import STARTUP_SETTINGS, configure
from ordertide.shop import Shop, scratch_warehouse
from ordertide.sources.topics import FolderTopics
from tests.awkward_shop import generate_edge_case_shop
from tests.support import write_export

# Compilation dominates test run time, so cache generated code and reuse it across streams.
TEST_SPARK_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config(map=TEST_SPARK_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_shop(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("awkward"), *awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark):
    return scratch_warehouse(spark)


@pytest.fixture
def shop(spark, warehouse, tmp_path):
    """Return a live shop with an empty data lake that reads topic messages from `tmp_path`."""
    return Shop(spark, topics=FolderTopics(spark, str(tmp_path)), warehouse=warehouse)


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
