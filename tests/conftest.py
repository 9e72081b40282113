import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from halfstar.session import get_session
from tests.awkward import write_data_folder
from tests.helpers import DATA_SETTINGS, NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def require_sample_folder(name: str) -> str:
    """Return a dataset path under ``TEST_DATA_DIR``, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return require_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_data() -> str:
    return require_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=DATA_SETTINGS)
def data(request, spark) -> Iterator[str]:
    """Run a test against both the sample and edge-case datasets."""
    with settings(spark, DATA_SETTINGS[request.param]):
        yield request.getfixturevalue(f"{request.param}_data")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark) -> Iterator[None]:
    """Run a test with both broadcast joins and shuffle joins."""
    with settings(spark, NO_BROADCAST if request.param == "shuffle" else {}):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans
