from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="module")
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with fewer shuffle partitions, since the test corpora are tiny."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[int]:
    """Reduce the Arrow batch size so that even small tables cross many batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    yield 13
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
