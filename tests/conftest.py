from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from starsift.session import SESSION_SETTINGS
from tests.odd_tables import write_tables
from tests.support import make_examples


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.defaultJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            map={
                key: value
                for key, value in SESSION_SETTINGS.items()
                if "stateStore" not in key
            }
        )
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def one_label_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("one-label"), n_rows=40, positive_share=1
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), n_rows=0)


@pytest.fixture(params=["shop_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def five_comments(spark):
    """A training set small enough to compute expected results by hand."""
    labelled = [
        ("good good fast", 1),
        ("good phone", 1),
        ("fast phone", 1),
        ("bad slow", 0),
        ("bad phone", 0),
    ]
    return make_examples(spark, labelled)


@pytest.fixture(scope="session")
def four_comments(spark):
    """The test set for ``five_comments``."""
    return make_examples(
        spark,
        [("good phone", 1), ("bad bad", 0), ("slow phone", 1), ("fast", 1)],
        first_id=6,
    )
