import os
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pytest

from tests import shops
from tillbook.operators import joins
from tillbook.session import build_session
from tillbook.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The next three settings reduce query planning time, which dominates on tiny datasets.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            # DST changes at midnight here, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure, monkeypatch):
    """Force large-scale plans on small data: multiple partitions, skew handling, no broadcasts."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HEAVY_KEY_PAIRS", 100)
    monkeypatch.setattr(joins, "HEAVY_KEY_SAMPLE", 1.0)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def despite_crashes(monkeypatch):
    """Retry a job until it succeeds, injecting a failure before and after each table's commit."""
    original_commit = Table.commit

    def run_with_retries(job):
        attempts = Counter()

        def flaky_commit(table, *args):
            attempts[table.name] += 1
            if attempts[table.name] > 1:
                original_commit(table, *args)
            if attempts[table.name] <= 2:
                raise OSError("power cut")

        with monkeypatch.context() as patched:
            patched.setattr(Table, "commit", flaky_commit)
            for _ in range(50):
                with suppress(OSError):
                    return job()
        pytest.fail("the job never came to an end")

    return run_with_retries


@pytest.fixture(scope="session")
def sample_data():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory):
    return shops.write(tmp_path_factory.mktemp("corner"), shops.make_small_shop())


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return shops.write(tmp_path_factory.mktemp("messy"), shops.messy_shop(seed=1))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write(tmp_path_factory.mktemp("empty"), shops.make_empty_shop())
