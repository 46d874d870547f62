"""The two partition layouts for tables partitioned by day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.columns import PARTITION_COLUMNS
from tillmere.functions.dates import date_parts


@dataclass(frozen=True)
class YearMonthDayLayout:
    """Partitions like ``year=2024/month=3/day=7``, derived by applying ``parse`` to the ``order_date`` string."""

    parse: Callable[[str], Column]
    columns = PARTITION_COLUMNS

    def add_columns(self, df: DataFrame) -> DataFrame:
        """Add the partition columns."""
        return df.withColumns(date_parts(self.row_day()))

    def row_day(self) -> Column:
        """Derive a row's partition date from its data."""
        return self.parse("order_date")

    def stored_day(self) -> Column:
        """Return a row's partition date using only the partition columns."""
        return F.make_date(*self.columns)

    def folder_day(self, partition_values: Sequence[str]) -> date:
        """Parse the values in a partition path into a date."""
        return date(*map(int, partition_values))

    def folder_values(self, day: date) -> list[set[str]]:
        """Return a date's possible values at each partition level, with and without zero padding."""
        return [{str(part), f"{part:02}"} for part in (day.year, day.month, day.day)]


@dataclass(frozen=True)
class DateColumnLayout:
    """Partitions like ``order_date=2024-03-07``, derived from a column of dates or ISO date strings."""

    name: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the partition columns."""
        return (self.name,)

    def add_columns(self, df: DataFrame) -> DataFrame:
        """Cast the partition column to a date."""
        return df.withColumn(self.name, self.row_day())

    def row_day(self) -> Column:
        """Derive a row's partition date from its data."""
        return F.col(self.name).cast("date")

    def stored_day(self) -> Column:
        """Return a row's partition date using only the partition column."""
        return F.col(self.name)

    def folder_day(self, partition_values: Sequence[str]) -> date:
        """Parse the value in a partition path into a date."""
        return date.fromisoformat(partition_values[0])

    def folder_values(self, day: date) -> list[set[str]]:
        """Return a date's possible values at each partition level."""
        return [{day.isoformat()}]


PartitionLayout = YearMonthDayLayout | DateColumnLayout
