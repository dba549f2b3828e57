import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import city, create_df, write_tables
from vanehouse.session import build_session
from vanehouse.sources.warehouse import Warehouse

# On tables this small, the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone to expose unintended time zone conversions."""
    session = build_session(
        "vanehouse-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def given_tables():
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(given_tables, tmp_path_factory):
    """Map dataset names to the directories of the provided, edge-case and empty tables."""
    return {
        "sf0.001": str(given_tables / "sf0.001"),
        "sf0.01": str(given_tables / "sf0.01"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    empty_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    empty_warehouse.create()
    return empty_warehouse


@pytest.fixture
def seeded(spark, warehouse):
    """Return a warehouse seeded with two cities."""
    warehouse.cities.append(
        create_df(spark, "cities", [city(1, "Alder"), city(2, "Bréal")])
    )
    return warehouse
