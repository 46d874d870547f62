"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Like Spark, treat names that start with an underscore or a dot as metadata rather than data.
VISIBLE_FILES_GLOB = "[^_.]*"
# By default, the file stream source ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"
FILES_PER_BATCH = 10_000


def join_path(base: str, *parts: str) -> str:
    """Join path segments onto ``base``, avoiding a double slash, which object stores would preserve."""
    return "/".join([base.rstrip("/"), *parts])


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader for all new files, oldest first. Capping the batch size limits reprocessing on restart."""
    return spark.readStream.options(
        maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )


def build_literal_path_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader that treats file paths literally, with glob expansion disabled."""
    return spark.read.option("__globPaths__", False)


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, join_path(self.path, name))

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def beside(self, suffix: str) -> "Location":
        """Return a hidden sidecar location next to this path, such as ``_sales.journal`` for ``sales``."""
        parent, _, name = self.qualified().rpartition("/")
        return Location(self.spark, parent) / f"_{name}.{suffix}"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._hadoop_path)

    def find(self, *patterns: str) -> list[str]:
        """Return sorted relative paths matching one glob pattern per level, or an empty list if the directory is missing."""
        statuses = self._system.globStatus((self / "/".join(patterns))._hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # A table has thousands of partitions, so fetch the paths as one string to avoid a Py4J call for each.
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-len(patterns) :])
            for path in joined_paths.split("\0")
            if path
        )

    def children(self) -> list["Location"]:
        """List the directory's non-hidden entries, sorted by name."""
        return [self / name for name in self.find(VISIBLE_FILES_GLOB)]

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._hadoop_path)

    def read_text(self) -> str | None:
        """Read a small text file, or return None if it doesn't exist."""
        if not self.exists():
            return None
        with closing(self._system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        with closing(self._system.create(self._hadoop_path)) as stream:
            stream.write(bytearray(text.encode()))

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


class ManagedFolder:
    """A directory created and owned by the current run. These are the only paths the library deletes."""

    def __init__(self, location: Location):
        if location.exists():
            raise FileExistsError(location.path)
        location.make_folder()
        self.location = location

    def remove(self, first: str | None = None) -> None:
        """Delete the directory, optionally starting with ``first``, an entry whose removal invalidates the rest."""
        for target in ([self.location / first] if first else []) + [self.location]:
            target._system.delete(target._hadoop_path, True)
