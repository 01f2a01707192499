import os
from pathlib import Path

import pytest

from tests.made_up import write_edge_case_tables
from visitcast.operators import lookup, slices, tiles
from visitcast.session import start_session


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST; results must not depend on the session time zone."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force small inputs through the large-scale code paths: slicing, salting and no auto-broadcast joins."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 6)
    monkeypatch.setattr(slices, "MAX_SLICES", 64)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def compared_pairs(spark, monkeypatch):
    """Return a function that reports how many distances the density search has computed since the last call."""
    counter = spark.sparkContext.accumulator(0)
    original_within = tiles._within

    def counting_within(left, right, radius):
        counter.add(len(left) * len(right))
        return original_within(left, right, radius)

    def get_and_reset_count():
        count, counter.value = counter.value, 0
        return count

    monkeypatch.setattr(tiles, "_within", counting_within)
    return get_and_reset_count
