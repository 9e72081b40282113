from collections.abc import Iterator

import pytest

from tests.helpers import NO_BROADCAST, settings


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate a large dataset with multiple shuffle partitions and no broadcast joins."""
    large_data_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, {**NO_BROADCAST, **large_data_conf}):
        yield
