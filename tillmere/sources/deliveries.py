"""Parse delivered CSV files using each file's own header.

Column order, spelling and count vary by source. Spark's CSV reader would apply one file's header to all files, so
lines are parsed by position here and mapped to the column names in their own file's header. All files are parsed in
a single scan, regardless of the number of header layouts.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.functions.csv_lines import (
    parse_all_fields,
    is_blank,
    parse_leading_fields,
)
from tillmere.functions.names import folder_of, standard_header
from tillmere.functions.numbers import total

# More distinct column names than this indicates headerless files, whose first lines can't be used as a schema.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class Deliveries(ABC):
    """A set of delivered files. ``files`` holds their ``file_id``, ``file_path`` and ``arrived_at``.

    A delivery consists of all files in one directory.
    """

    files: DataFrame

    @property
    @abstractmethod
    def headers(self) -> DataFrame:
        """``files`` with each file's ``header_line``."""

    @property
    @abstractmethod
    def raw_lines(self) -> DataFrame:
        """``file_id``, ``line_id`` and ``line_text`` of each non-header line. May include files not in ``files``."""

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read the files."""
        return self.files.sparkSession

    @property
    def column_names(self) -> list[str]:
        """The sorted union of normalized column names across all files."""
        return sorted(self._last_field_nos)

    def where(self, condition: Column) -> Self:
        """Filter the files by a condition."""
        return replace(self, files=self.files.where(condition))

    def matching(
        self, other: DataFrame, condition: Column | str, how: str = "left_semi"
    ) -> Self:
        """Keep the files that have a match in ``other``, or the unmatched files when ``how`` is ``left_anti``."""
        return replace(self, files=self.files.join(other, condition, how))

    def header_fields(self) -> DataFrame:
        """Return one row per file and header field: 1-based ``field_no``, ``header_name`` and normalized ``column_name``."""
        fields_df = self.headers.select(
            "*",
            F.posexplode(parse_all_fields("header_line")).alias(
                "position", "header_name"
            ),
        )
        return fields_df.withColumns(
            {
                "field_no": F.col("position") + 1,
                "column_name": standard_header("header_name"),
            }
        )

    def filled_lines(self) -> DataFrame:
        """Return ``raw_lines`` with blank lines removed."""
        return self.raw_lines.where(~is_blank("line_text"))

    def lines(self) -> DataFrame:
        """Parse each non-blank line into a ``fields`` array.

        Rows include their file's ``file_path``, ``header_id`` and ``header_width``. Use ``value`` to get a field by name.
        """
        all_names = F.lit(self.column_names).cast("array<string>")
        layouts_df = self.headers.withColumn("names", normalize_header_names()).select(
            "file_id",
            "file_path",
            header_id().alias("header_id"),
            F.size("names").alias("header_width"),
            F.transform(
                all_names,
                lambda name: (F.array_position("names", name) - 1).cast("int"),
            ).alias("positions"),
        )
        record = parse_leading_fields(
            "line_text", max(self._last_field_nos.values(), default=1)
        )
        parsed_df = (
            self.filled_lines()
            .join(layouts_df, "file_id")
            .withColumn("record", evaluate_once(record))
        )
        return parsed_df.withColumn("fields", F.array("record.*")).drop("record")

    def value(self, name: str) -> Column:
        """Return the named column of ``lines`` as a string, or null if it is empty or missing from the file.

        If several header fields normalize to the same name, the first is used.
        """
        if name not in self._last_field_nos:
            return F.lit(None).cast("string")
        return F.get("fields", F.get("positions", self.column_names.index(name)))

    def records(self) -> DataFrame:
        """Return the non-blank lines with one string column for each of ``column_names``."""
        return self.lines().select(
            [self.value(name).alias(name) for name in self.column_names]
        )

    def line_counts(self) -> DataFrame:
        """Count the non-blank lines per ``folder`` as ``source_rows``."""
        file_counts_df = self.files.join(self._lines_per_file(), "file_id", "left")
        return file_counts_df.groupBy(folder_of("file_path").alias("folder")).agg(
            total("line_count").alias("source_rows")
        )

    def _lines_per_file(self) -> DataFrame:
        return (
            self.filled_lines().groupBy("file_id").agg(F.count("*").alias("line_count"))
        )

    @cached_property
    def _last_field_nos(self) -> dict[str, int]:
        max_positions = (
            self.header_fields()
            .groupBy("column_name")
            .agg(F.max("field_no"))
            .take(MAX_COLUMNS + 1)
        )
        if len(max_positions) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than {MAX_COLUMNS} different columns"
            )
        return dict(max_positions)


@dataclass(frozen=True)
class ArchivedDeliveries(Deliveries):
    """Deliveries archived in two tables: file metadata with ``header_line``, and raw lines (batch or streaming)."""

    archived_lines: DataFrame

    @property
    def headers(self) -> DataFrame:
        return self.files

    @property
    def raw_lines(self) -> DataFrame:
        return self.archived_lines


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so Spark doesn't inline it into every filter on it."""
    return F.explode(F.array(expr))


def normalize_header_names() -> Column:
    """Return the normalized column names of ``header_line``, in header order."""
    return F.transform(parse_all_fields("header_line"), standard_header)


def header_id() -> Column:
    """Return a hash of ``header_line`` that identifies it across runs."""
    return F.md5("header_line")
