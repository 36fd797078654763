import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.helpers import run_reference_sql, write_exports
from tillhouse import build_session
from tillhouse.operators import lookup


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # On small test inputs, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """Return the path of a dataset with enough orders to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def orders(data_dir):
    """Return the silver orders for ``data_dir`` as a pandas DataFrame, computed without Spark."""
    return run_reference_sql("silver_orders", data_dir).to_pandas()


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable lookup table broadcasts and treat keys with over 100 rows as hot keys."""
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 100)
