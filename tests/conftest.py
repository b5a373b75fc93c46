import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketbook.session import SESSION_SETTINGS
from tests.odd_shop import generate_edge_case_shop
from tests.small_shop import build_small_shop
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving time: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_source():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), build_small_shop())


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_shop())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
