"""Parquet tables, unpartitioned or partitioned by date, with writes that are safe to retry.

A table is a plain directory that any Parquet reader can read, and is only modified through Spark's own save modes.
It supports a single writer at a time, which must call ``recover`` first.
"""

import logging
import secrets
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmere.functions.dates import Day, is_in_dates
from tillmere.session import (
    EXECUTION_SETTINGS,
    ROWS_PER_TASK,
    settings,
    get_task_size_settings,
    get_write_options,
)
from tillmere.sources.folders import VISIBLE_FILES_GLOB, Location, join_path
from tillmere.sources.journal import WriteAttempt, WriteIntent, Journal
from tillmere.sources.layouts import PartitionLayout

log = logging.getLogger(__name__)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CONCURRENT_WRITES = 8
# On any file system, writes have a per-file cost as well as a per-byte cost. Unless the session overrides this
# setting, even a small write to many partitions is therefore spread across all cores.
LEAST_TASK_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
LEAST_WRITE_SIZE = "1k"

# Names of the journal's serial counters: one for writes that may add rows, one for writes that replace files.
ADDITION, REWRITE = "addition", "rewrite"
# Replacement files are named with this prefix followed by the rewrite's serial number.
REWRITTEN_PREFIX = "part-r"


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit partition discovery to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> set[Day]:
    """Collect a date expression's distinct values for partition pruning. The date range bounds the result size."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of Parquet files.

    ``schema`` declares the columns that readers can rely on, including partition columns; files may contain more.
    ``arrange`` distributes rows across write tasks. By default rows are rebalanced by the partition columns and
    adaptive execution splits large partitions, which keeps the file count low without skewing tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout | None = None
    arrange: Callable[[DataFrame], DataFrame] | None = None

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the declared columns. If ``days`` is given, other partitions are pruned before file listing."""
        return self._scan(self.spark.read.schema(self.schema), days).select(
            *self.schema.names
        )

    def read_merged(self, days: Collection[Day] | None = None) -> DataFrame:
        """Like ``read``, but merge the schemas of all files. Columns missing from a file are null."""
        df = self._scan(self.spark.read.option("mergeSchema", True), days)
        # Spark can't infer the type of a partition column from the null partition alone.
        void_columns = [
            name
            for name, dtype in df.dtypes
            if dtype == "void" and name in self.schema.names
        ]
        return df.withColumns(
            {
                name: F.col(name).cast(self.schema[name].dataType)
                for name in void_columns
            }
        )

    def partitions(self, days: Collection[Day] | None = None) -> dict[Day, str]:
        """Map each partition date to its path. If ``days`` is given, list only the directories that could match."""
        if self.layout is None:
            return {}
        patterns = (
            ["*"] * len(self.layout.columns)
            if days is None
            else self._value_patterns(days)
        )
        folders = self._location.find(
            *[
                f"{name}={pattern}"
                for name, pattern in zip(self.layout.columns, patterns)
            ]
        )
        paths_by_day = {
            self._folder_day(folder): join_path(self.path, folder) for folder in folders
        }
        return {
            day: folder
            for day, folder in paths_by_day.items()
            if days is None or day in days
        }

    def newest_days(self) -> Iterator[Day]:
        """Iterate over partition dates in descending order, listing directories lazily."""
        return map(
            self._folder_day, self._newest_folders(self._location, self.layout.columns)
        )

    def is_partitioned(self) -> bool:
        """Return whether the table's path contains partition directories."""
        return bool(self.layout and self._location.find(f"{self.layout.columns[0]}=*"))

    def companion(
        self, suffix: str, schema: StructType, layout: PartitionLayout | None = None
    ) -> "Table":
        """Return a sidecar metadata table stored next to this one."""
        return Table(self.spark, self._location.beside(suffix).path, schema, layout)

    def unshuffled(self) -> "Table":
        """Return this table configured to write without a shuffle, for rows already clustered by date."""
        return replace(self, arrange=lambda df: df)

    def leftovers(self) -> list["Table"]:
        """Return the staging tables left behind by interrupted rewrites."""
        staged = [
            Table(self.spark, attempt.staged_path, self.schema)
            for attempt in self.journal.interrupted()
        ]
        return [table for table in staged if not table.is_new()]

    def exists(self) -> bool:
        """Return whether the table's path exists, even as an empty directory."""
        return self._location.exists()

    def is_new(self) -> bool:
        """Return whether nothing has been written to the table yet."""
        return not (self._location.is_file() or self._location.children())

    def is_at(self, path: str) -> bool:
        """Return whether a path, once fully qualified, is this table's location."""
        return Location(self.spark, path).qualified() == self._location.qualified()

    def days_of(self, change: str) -> set[Day] | None:
        """Return the partition dates written under a change ID, or None if it hasn't been committed."""
        return self.journal.days_of(change)

    def append(self, df: DataFrame, change: str | None = None) -> set[Day]:
        """Append rows, all or nothing, and return their partition dates. Idempotent for a given ``change`` ID."""
        if (committed_days := self.journal.days_of(change)) is not None:
            return committed_days
        self._check_layout()
        self._check_types(df)
        self.journal.next_serial(ADDITION)
        with self.journal.attempt() as attempt:
            attempt.declare(WriteIntent("append", change))
            written_days = self._write(df, "append", attempt.file_prefix)
            self.journal.record(change, written_days)
        return written_days

    def replace(self, df: DataFrame, days: Collection[Day] | None = None) -> set[Day]:
        """Overwrite the partitions in ``df``, truncate the rest of ``days`` or the table, and return the dates written.

        ``df`` must be derived from other tables, because recovery simply reruns the job. Existing rows stay readable
        until the new ones have been computed.
        """
        self.journal.next_serial(ADDITION)
        if self.is_new():
            return self._write(df, "append")
        if self.layout is None:
            # Spark deletes the contents of an unpartitioned directory before it runs the query.
            return self.rewrite(df)
        self._check_layout()
        if days is not None:
            self._check_types(df)
        return self._overwrite(df, days)

    def rewrite(
        self,
        df: DataFrame,
        days: Collection[Day] | None = None,
        change: str | None = None,
    ) -> set[Day]:
        """Like ``replace``, for rows derived from this table. They are staged first, so a crash loses no data.

        A row outside ``days``, such as one stored in the wrong partition, fails the run because it would overwrite
        the whole partition for its own date.
        """
        if (committed_days := self.journal.days_of(change)) is not None:
            return committed_days
        if self.is_new():
            return self.append(df, change)
        self._check_layout()
        if days is not None:
            self._check_types(df)
            df = self._confined(df, days)
        with self.journal.attempt() as attempt:
            with settings(df.sparkSession, get_task_size_settings(df.sparkSession)):
                df.write.options(**get_write_options(self.spark)).parquet(
                    attempt.staged_path
                )
            attempt.declare(WriteIntent("rewrite", change, days))
            staged_df = self.spark.read.schema(df.schema).parquet(attempt.staged_path)
            skip_shuffle = (
                self.layout
                and not self.arrange
                and self._lies_by_day(staged_df, len(df.inputFiles()))
            )
            written_days = (self.unshuffled() if skip_shuffle else self)._overwrite(
                staged_df, days
            )
            self.journal.record(change, written_days)
        return written_days

    def recover(self) -> "Table":
        """Prepare to write: create the directory, complete interrupted rewrites and roll back interrupted appends."""
        self._check_layout()
        self._location.make_folder()
        interrupted = [
            (attempt, attempt.intent()) for attempt in self.journal.unsettled()
        ]
        # Rolling back an append is itself a rewrite. If that was also interrupted, it must be completed first.
        interrupted.sort(
            key=lambda entry: entry[1] is not None and entry[1].kind == "append"
        )
        for attempt, intent in interrupted:
            if intent and self.journal.days_of(intent.change) is None:
                log.warning(
                    "%s: recovering from an interrupted %s", self.path, intent.kind
                )
                if intent.kind == "append":
                    self._take_back(attempt)
                else:
                    written_days = self._overwrite(
                        self.spark.read.parquet(attempt.staged_path), intent.days
                    )
                    self.journal.record(intent.change, written_days)
            attempt.settle()
        return self

    @cached_property
    def journal(self) -> Journal:
        """The write journal stored next to the table."""
        return Journal(self._location)

    @cached_property
    def _location(self) -> Location:
        return Location(self.spark, self.path)

    def _value_patterns(self, days: Collection[Day]) -> list[str]:
        null_values = [{NULL_PARTITION}] * len(self.layout.columns)
        levels = zip(
            null_values, *[self.layout.folder_values(day) for day in days if day]
        )
        return ["{" + ",".join(set().union(*level)) + "}" for level in levels]

    def _newest_folders(
        self, parent: Location, partition_cols: tuple[str, ...]
    ) -> Iterator[str]:
        def descending_sort_key(name: str) -> int:
            value = name.partition("=")[2]
            return 0 if value == NULL_PARTITION else -int(value.replace("-", ""))

        for name in sorted(
            parent.find(f"{partition_cols[0]}=*"), key=descending_sort_key
        ):
            subfolders = (
                self._newest_folders(parent / name, partition_cols[1:])
                if partition_cols[1:]
                else [""]
            )
            yield from (f"{name}/{folder}".rstrip("/") for folder in subfolders)

    def _folder_day(self, folder: str) -> Day:
        values = [name.partition("=")[2] for name in folder.split("/")]
        return None if NULL_PARTITION in values else self.layout.folder_day(values)

    def _scan(self, reader: DataFrameReader, days: Collection[Day] | None) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        if days is None:
            folders = [] if self.is_new() else [self.path]
        else:
            folders = list(self.partitions(days).values())
            reader = reader.option("basePath", self.path)
        if not folders:
            reader = reader.schema(self.schema)
        with settings(self.spark, get_listing_settings(self.spark)):
            return reader.parquet(*folders)

    def _confined(self, df: DataFrame, days: Collection[Day]) -> DataFrame:
        partition_error = F.raise_error(
            F.lit(
                f"a row for {self.path} lies outside the days that are being rewritten"
            )
        )
        partition_check = F.when(
            is_in_dates(self.layout.row_day(), days), True
        ).otherwise(partition_error)
        # The nondeterministic term prevents predicate pushdown below joins and filters that would drop such rows.
        return df.where(partition_check | (F.spark_partition_id() < 0))

    def _lies_by_day(self, staged_df: DataFrame, source_file_count: int) -> bool:
        """Return whether an unshuffled write exceeds the source file count by at most about one file per date."""
        row_counts = staged_df.groupBy(
            self.layout.row_day().alias("day"), F.input_file_name()
        ).count()
        days = row_counts.groupBy("day").agg(
            (F.count("*") - 1 - F.sum("count") / ROWS_PER_TASK).alias("further_files")
        )
        return bool(days.agg(F.sum("further_files") <= source_file_count).first()[0])

    def _overwrite(self, df: DataFrame, days: Collection[Day] | None) -> set[Day]:
        old_partitions = self.partitions(days)
        written_days = self._write(
            df, "overwrite", f"{REWRITTEN_PREFIX}{self.journal.next_serial(REWRITE)}"
        )
        # Dynamic overwrite skips partitions with no rows left. Truncate them, as the catalog still lists their paths.
        if stale_paths := [
            old_partitions[day] for day in old_partitions.keys() - written_days
        ]:
            empty_df = self.read(days=()).drop(*self.layout.columns)
            with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
                list(
                    pool.map(
                        lambda folder: empty_df.write.mode("overwrite").parquet(folder),
                        stale_paths,
                    )
                )
        return written_days

    def _write(self, df: DataFrame, mode: str, file_prefix: str = "part") -> set[Day]:
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": file_prefix,
            # With a shared attempt ID, the committer would also commit task output left behind by a killed run.
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30)),
            **get_write_options(self.spark),
        }
        if self.layout is None:
            df.write.mode(mode).options(**options).parquet(self.path)
            return set()
        df = self.layout.add_columns(df)
        df = (
            self.arrange(df)
            if self.arrange
            else df.hint("rebalance", *self.layout.columns)
        )
        day = self.layout.stored_day()
        observation = Observation()
        df = df.observe(
            observation,
            F.collect_set(day).alias("days"),
            F.count_if(day.isNull()).alias("undated"),
        )
        spark = df.sparkSession
        sizes = {
            **get_task_size_settings(spark),
            LEAST_TASK_SIZE: spark.conf.get(LEAST_TASK_SIZE, LEAST_WRITE_SIZE),
        }
        with settings(spark, EXECUTION_SETTINGS | sizes):
            df.write.mode(mode).options(**options).partitionBy(
                *self.layout.columns
            ).parquet(self.path)
        metrics = observation.get
        return {*metrics["days"], *([None] if metrics["undated"] else [])}

    def _take_back(self, attempt: WriteAttempt) -> None:
        if self._any_file() is None:
            return
        is_appended = F.col("_metadata.file_name").startswith(attempt.file_prefix)
        days = (
            collect_distinct_dates(
                self.read().where(is_appended), self.layout.stored_day()
            )
            if self.layout
            else None
        )
        if days is None or days:
            self.rewrite(self.read_merged(days).where(~is_appended), days)

    def _check_layout(self) -> None:
        """Raise if the path's contents don't match the table's layout, for example because the path is mistyped."""
        if self._location.is_file():
            raise ValueError(
                f"{self.path} is a file; only a folder can be written as a table"
            )
        for name in self._location.find(VISIBLE_FILES_GLOB):
            is_valid = (
                name.startswith(f"{self.layout.columns[0]}=")
                if self.layout
                else name.endswith(".parquet")
            )
            if not is_valid:
                raise ValueError(
                    f"{self.path} holds {name}, which doesn't fit the table's layout"
                )

    def _check_types(self, df: DataFrame) -> None:
        """Raise if a column's type differs from the stored type, since Spark couldn't read the files together."""
        if (sample_file := self._any_file()) is None:
            return
        stored_types = {
            name.lower(): dtype
            for name, dtype in self.spark.read.parquet(sample_file).dtypes
        }
        for name, dtype in df.dtypes:
            if stored_types.get(name.lower(), dtype) != dtype:
                raise ValueError(
                    f"{self.path} stores {name} as {stored_types[name.lower()]}, not as {dtype}"
                )

    def _any_file(self) -> str | None:
        folders = (
            self._newest_folders(self._location, self.layout.columns)
            if self.layout
            else [""]
        )
        return next(
            (
                file.path
                for folder in folders
                for file in (self._location / folder).children()
            ),
            None,
        )
