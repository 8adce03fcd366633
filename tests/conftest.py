import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerloom import build_session
from tests.support import billing, society, write_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone far from UTC and an ASCII charset to expose any dependence on machine defaults.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample inputs sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(tmp_path: Path) -> Callable[..., str]:
    """Return a factory for input folders, which by default contain the company Acme and its entity B1."""
    counter = count()

    def make_inputs(**tables) -> str:
        tables = {"societies": [society()], "billings": [billing()], **tables}
        return write_inputs(tmp_path / f"in{next(counter)}", **tables)

    return make_inputs


@pytest.fixture
def out(tmp_path: Path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
