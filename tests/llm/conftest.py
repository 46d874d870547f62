"""Verify that each test module's tasks can be deserialized on executors without the library installed."""

import pickle
import subprocess
import sys
from collections.abc import Iterator
from unittest import mock

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

LOAD_WITHOUT_LIBRARY = """
import pickle, sys
sys.modules["tillmere"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module", autouse=True)
def self_contained_tasks() -> Iterator[None]:
    """Capture the closures sent to workers and unpickle them in a subprocess that can't import the library."""
    tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def recording_dumps(serializer: CloudPickleSerializer, command: object) -> bytes:
        pickled = original_dumps(serializer, command)
        # Large closures are pickled normally and then again as a broadcast handle. Skip the handle.
        if not isinstance(command, Broadcast):
            tasks.append(pickled)
        return pickled

    with mock.patch.object(CloudPickleSerializer, "dumps", recording_dumps):
        yield
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_LIBRARY],
        input=pickle.dumps(tasks),
        check=True,
    )
