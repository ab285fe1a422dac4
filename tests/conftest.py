from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scholarlake.session import build_session
from scholarlake.sources.lake import Lake
from scholarlake.sources.warehouse import Warehouse
from tests import odd_rows, random_rows
from tests.rows import write_data_folder

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with a large UTC offset to catch time-zone-dependent results."""
    session = build_session(
        "scholarlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def make_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Lake]:
    """Return a factory that builds a `Lake` from rows created with `tests.rows`."""

    def build_lake(**tables: list[dict]) -> Lake:
        return Lake(spark, write_data_folder(tmp_path_factory.mktemp("data"), **tables))

    return build_lake


@pytest.fixture(scope="module", params=["sample", "odd", "random", "empty"])
def data_dir(request, data_root: Path, make_lake: Callable[..., Lake]) -> str:
    """Provide each dataset that every query must handle: sample, edge-case, random and empty."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    synthetic_data = {
        "odd": odd_rows.TABLES,
        "random": random_rows.tables(seed=3),
        "empty": {},
    }
    return make_lake(**synthetic_data[request.param]).data_dir


@pytest.fixture
def left_behind(spark: SparkSession) -> Callable[[], set[str]]:
    """Return a function listing entries added to the shared checkpoint folder during the test."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    initial_entries = set(os.listdir(checkpoint_dir))
    return lambda: set(os.listdir(checkpoint_dir)) - initial_entries


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config, and restore the originals after the test."""
    original_conf: dict[str, str | None] = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
