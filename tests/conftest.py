import os
from pathlib import Path

import pytest

from riskloom.dates import EXTRACT_DATE
from riskloom.lake.layout import Lake
from riskloom.session import start_session
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for one test, and restore the original values on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), EXTRACT_DATE)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory):
    """Write the smallest supplied tables plus edge-case rows that exercise every parser, join and tie-break."""
    return builders.write_tables(
        builders.make_edge_case_rows(),
        tmp_path_factory.mktemp("odd"),
        onto=data_root / "sf0.001",
    )


@pytest.fixture(scope="session")
def book():
    """Return a small loan portfolio whose defaults correlate with the interest rate, plus the edge-case rows."""
    edge_case_rows = builders.make_edge_case_rows()
    return {
        name: rows + edge_case_rows[name]
        for name, rows in builders.make_synthetic_portfolio().items()
    }


@pytest.fixture(scope="session")
def book_tables(book, tmp_path_factory):
    return builders.write_tables(book, tmp_path_factory.mktemp("book"))


@pytest.fixture(scope="session")
def book_feeds(book, tmp_path_factory):
    return builders.write_feeds(book, tmp_path_factory.mktemp("feeds"))
