import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from defect_curves.sources.stored import StoredTable
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset so that time zone bugs show up as a shifted day or month.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small tables with nulls, duplicates, orphan keys and edge-case names."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(settings, monkeypatch):
    """Plan every join as if its tables were too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("defect_curves.operators.star.CALENDAR_BYTES", -1)
    monkeypatch.setattr("defect_curves.operators.star.UNSALTED_PROJECTS_BYTES", -1)
    monkeypatch.setattr("defect_curves.operators.joins.BROADCAST_KEYS", 0)
    monkeypatch.setattr("defect_curves.plans.audits.LOSING_KEYS_BYTES", -1)
    monkeypatch.setattr("defect_curves.sources.stored._BROADCAST_CHANGES_BYTES", -1)


@pytest.fixture
def stop_once(monkeypatch):
    """Inject a failure into the first attempt to write a given batch to a given stored table."""
    pending_failures = set()
    original_write = StoredTable._write

    def write_or_fail(table: StoredTable, batch_id: int, *args, **kwargs) -> None:
        if (write_key := (Path(table.path).name, batch_id)) in pending_failures:
            pending_failures.remove(write_key)
            raise InterruptedError("stopped by the test")
        original_write(table, batch_id, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "_write", write_or_fail)
    return lambda table_name, batch_id: pending_failures.add((table_name, batch_id))
