"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet, so they outlive any executor. A job clears away the large ones
when it is done. Those that a returned DataFrame still reads from have to stay, so the folder should be expired by
age, like any checkpoint folder.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillmere.session import EXECUTION_SETTINGS, settings, get_write_options
from tillmere.sources.folders import Location, ManagedFolder, join_path

SCRATCH_FOLDER_NAME = "tillmere-scratch"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused scratch path."""
    folder = _work_folder.get() or join_path(
        _get_scratch_root(spark), SCRATCH_FOLDER_NAME
    )
    return join_path(folder, f"{label}-{uuid.uuid4().hex}")


def is_scratch_path(path: str) -> bool:
    """Return whether a path is in scratch space."""
    return SCRATCH_FOLDER_NAME in path.split("/")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to scratch space and read them back, truncating lineage and giving Spark accurate size statistics."""
    return _materialize_at(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch path and delete its contents on exit."""
    folder = ManagedFolder(Location(spark, new_scratch_path(spark, label)))
    try:
        yield (folder.location / "rows").path
    finally:
        folder.remove()


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes the files on exit."""
    with temporary_path(rows.sparkSession, label) as path:
        yield _materialize_at(rows, path)


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run a job and ``materialize`` its result. The job's other scratch files are deleted, even if it fails."""
    result_path = new_scratch_path(spark, label)
    with temporary_path(spark, f"{label}-work") as folder:
        token = _work_folder.set(folder)
        try:
            return _materialize_at(job(), result_path)
        finally:
            _work_folder.reset(token)


def _materialize_at(rows: DataFrame, path: str) -> DataFrame:
    with settings(rows.sparkSession, EXECUTION_SETTINGS):
        rows.write.options(**get_write_options(rows.sparkSession)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillmere-"))
    return sc.getCheckpointDir()
