import os
from pathlib import Path

import pytest

from storepulse.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from storepulse.session import start_session
from storepulse.storage.table_set import TableSet
from tests.support import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write small edge-case tables in which most rows are invalid, tied or duplicated."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write a dataset in which all tables except the settings tables are empty."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), made_up.make_settings_tables()
    )


@pytest.fixture
def hot_keys(spark):
    """Treat any key with more than three rows as a hot key, and disable lookup broadcasts."""
    spark.conf.set(HOT_KEY_ROWS_CONF, "3")
    spark.conf.set(BROADCAST_BYTES_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "published"))
