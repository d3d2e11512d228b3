import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from patronage.runtime import build_session
from tests import shops

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Results must not depend on the session time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and automatic broadcast joins disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("odd"), shops.generate_edge_case_shop(seed=1)
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("worked"), shops.make_worked_example()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})
