import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from hitloom.session import build_session
from tests import building


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset and daylight saving time exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_site() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_site() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory) -> str:
    return building.write_site(
        tmp_path_factory.mktemp("awkward"), building.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return building.write_site(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and a list of tuples."""
    return lambda schema, rows: spark.createDataFrame(
        building.build_arrow_table(schema, rows)
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure, monkeypatch) -> None:
    """Simulate a large dataset by disabling broadcast joins and treating repeated join keys as skewed."""
    monkeypatch.setattr("hitloom.operators.joins._SAMPLED_SHARE", 0.5)
    monkeypatch.setattr("hitloom.operators.joins._HOT_ROWS", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
