"""A Spark session tuned for these jobs. Results don't depend on any of the settings."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ticks compress so well that a megabyte is already a fair amount of work for one task.
    "spark.sql.files.openCostInBytes": "512k",
    # A flush writes many small files, so per-file overhead dominates; keep all cores writing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Research runs repeat the same few stages; reuse their generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Local runs consist of many short tasks. They benefit from small memory pages, a throughput GC
# and cheap process launches, since Hadoop runs ``chmod`` for every local file.
LOCAL_LINUX_CONF = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    is_local_linux = (
        sys.platform == "linux" and (master or "").partition("[")[0] == "local"
    )
    conf = {
        **RECOMMENDED_CONF,
        **(LOCAL_LINUX_CONF if is_local_linux else {}),
        **(extra_conf or {}),
    }
    builder = SparkSession.builder.appName("tickloom").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
