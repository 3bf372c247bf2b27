import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyband.session import build_session
from tallyband.sources.catalog import SCHEMAS
from tests.building import make_table
from tests.compare import get_query_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01"])
def sample_dir(request: pytest.FixtureRequest, data_root: Path) -> Path:
    return data_root / request.param


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows: `table("k string, v int", ("a", 1), ("b", None))`."""
    return lambda schema, *rows: make_table(spark, schema, rows)


@pytest.fixture(scope="session")
def segments(table: Callable[..., DataFrame]) -> DataFrame:
    return table(SCHEMAS["product_segments"], ("P1", "Seg 1-3"), ("Q1", "Seg 4-6"))


@pytest.fixture(scope="session")
def age_ranges(table: Callable[..., DataFrame]) -> DataFrame:
    return table(SCHEMAS["age_ranges"], (1, "Child"), (2, "Adult"), (3, "Elderly"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins to simulate query plans for large tables."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of each checkpointed or written DataFrame, since downstream plans omit it."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(
        df_class, "write", property(lambda df: get_writer(record_plan(df)))
    )
    return plans
