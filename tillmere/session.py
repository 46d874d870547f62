"""Spark sessions, scoped settings and job logging."""

import json
import logging
import math
import re
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("tillmere")

# Keep streaming state on disk in RocksDB rather than on the executor heap, and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Jobs apply these settings to large writes regardless of the session's configuration.
EXECUTION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, such as the one generated to parse a wide CSV row.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These settings never affect results; they only improve performance or resilience to data skew.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **EXECUTION_SETTINGS,
    **STATE_STORE_SETTINGS,
}

# Config key for extra options to pass to the library's Parquet writes, as a JSON object.
WRITE_OPTIONS = "spark.tillmere.writeOptions"

# Skip Hadoop's sidecar checksum files on local disk, since Parquet pages have their own checksums.
LOCAL_DISK_SETTINGS = {
    WRITE_OPTIONS: json.dumps(
        {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    ),
}

# Sorting or grouping full order lines takes about 400 bytes of memory per row, up to 20 times the size in Parquet.
ROWS_PER_TASK = 250_000
TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 512 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 64 << 20,
}


def build_session(
    app_name: str = "tillmere", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to ``spark-submit``."""
    config = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def build_local_session(
    cores: int = 8, memory: str = "8g", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **LOCAL_DISK_SETTINGS,
    }
    return build_session(overrides={**local_config, **(overrides or {})})


def get_write_options(spark: SparkSession) -> dict[str, str]:
    """Parse the Parquet write options from the session's ``WRITE_OPTIONS`` setting."""
    return json.loads(spark.conf.get(WRITE_OPTIONS, "{}"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``ROWS_PER_TASK`` rows per task, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / ROWS_PER_TASK / cores))


def get_task_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's task input size settings, capped at ``TASK_SIZE_LIMITS``."""

    def parse_bytes(size: str) -> int:
        number, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", size.lower()).groups()
        return int(number) << 10 * " kmgtp".index(unit)

    return {
        key: str(min(limit, parse_bytes(spark.conf.get(key))))
        for key, limit in TASK_SIZE_LIMITS.items()
    }


def get_settings_for_size(df: DataFrame) -> dict[str, str]:
    """Return task size settings with enough shuffle partitions for ``df``. Counts ``df``, so materialize it first."""
    spark = df.sparkSession
    key = "spark.sql.shuffle.partitions"
    return get_task_size_settings(spark) | {
        key: str(max(int(spark.conf.get(key)), estimate_task_count(spark, df.count())))
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def logged(job: str) -> Iterator[None]:
    """Log a job's start, duration and any exception, which is re-raised. Use as a decorator or context manager."""
    log.info("%s: started", job)
    start = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s: failed: %s", job, error)
        raise
    log.info("%s: finished in %.1f s", job, time.monotonic() - start)
