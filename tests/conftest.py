import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests import shops
from tests.support import sample_folder
from tillhouse.session import build_session, session_settings

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    local_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", local_conf)


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so small inputs span many partitions, as data would on a cluster."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory) -> str:
    return shops.write_extracts(
        tmp_path_factory.mktemp("corner_shop"), shops.corner_shop()
    )


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return shops.write_extracts(
        tmp_path_factory.mktemp("messy_shop"), shops.messy_shop()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_extracts(tmp_path_factory.mktemp("empty_shop"), {})
