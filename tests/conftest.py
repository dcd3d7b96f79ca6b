from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from pricetide import cli
from pricetide.session import build_session
from pricetide.sources.shop import ShopData
from pricetide.sources.warehouse import Warehouse
from tests.awkward_shop import write_edge_case_shop
from tests.support import data_dir
from tests.tiny_shop import write_tiny_shop

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # maxFailures=2 retries a failed task, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def database_url() -> str:
    """Return the JDBC URL of an embedded in-memory Derby database, which opens no port."""
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


@pytest.fixture
def shop(spark: SparkSession, tmp_path) -> ShopData:
    write_tiny_shop(tmp_path / "shop")
    return ShopData(spark, tmp_path / "shop")


@pytest.fixture
def command(shop: ShopData, warehouse: Warehouse) -> Callable[..., None]:
    """Return a function that runs the CLI against the tiny shop dataset and test warehouse."""
    return lambda *args: cli.main(
        [*args, "--data", shop.folder, "--warehouse", warehouse.root]
    )


@pytest.fixture(scope="session")
def awkward_shop(spark: SparkSession, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus handwritten edge cases."""
    output_dir = tmp_path_factory.mktemp("shop")
    write_edge_case_shop(data_dir("sf0.01"), output_dir)
    return str(output_dir)
