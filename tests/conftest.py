"""Shared fixtures for the Spark session, test snapshots, plan inspection and fault injection."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests import samples
from tillmere.session import build_local_session


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    overrides = {
        # Retry a failed task once to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "4",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_local_session(memory="4g", overrides=overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample snapshot directory, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a snapshot of edge-case rows and return its path."""
    return samples.write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def snapshot(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Parametrize a test over the realistic sample, edge-case and empty snapshots."""
    if request.param == "sample":
        return os.path.join(request.getfixturevalue("data_dir"), "sf0.001")
    if request.param == "odd":
        return request.getfixturevalue("odd_snapshot")
    return samples.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture[str]) -> Callable[..., str]:
    """Provide a function that returns a DataFrame's physical plan as text."""

    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(plan_of: Callable[..., str]) -> Callable[[Callable[[], object]], int]:
    """Provide a function that runs a job and counts shuffles in its order-line writes, except to ``.displaced``."""

    def count_shuffles(job: Callable[[], object]) -> int:
        original_write = DataFrameWriter.parquet
        plans = []

        def recording_write(writer: DataFrameWriter, path: str) -> None:
            if "product_name" in writer._df.columns and not path.endswith(".displaced"):
                plans.append(plan_of(writer._df, "simple"))
            original_write(writer, path)

        with mock.patch.object(DataFrameWriter, "parquet", recording_write):
            job()
        assert plans
        return sum(plan.count("Exchange hashpartitioning") for plan in plans)

    return count_shuffles


@pytest.fixture
def stop_at() -> Callable[..., AbstractContextManager[None]]:
    """Provide a context manager that injects a crash before the nth call to a function and expects the job to fail."""

    @contextmanager
    def inject_crash(target: object, name: str, call: int = 1) -> Iterator[None]:
        original = getattr(target, name)
        call_counter = iter(range(1, 10**6))

        def crash_on_nth_call(*args: object, **kwargs: object) -> object:
            if next(call_counter) == call:
                raise SimulatedCrash("stopped on purpose")
            return original(*args, **kwargs)

        with mock.patch.object(target, name, crash_on_nth_call), pytest.raises(
            Exception, match="stopped on purpose"
        ):
            yield

    return inject_crash
