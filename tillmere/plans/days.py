"""Repartition order lines by order date so that one shuffle serves both deduplication and the partitioned write.

All versions of a line share its order date. Shuffling by key spreads each date across tasks and forces a second shuffle
before the write. Only skewed (``crowded``) dates, which are too large for one task, need that; any hot key falls in one.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.columns import LINE_KEY
from tillmere.functions.dates import Day, is_in_dates
from tillmere.session import estimate_task_count

CROWDED_ROWS = 1_000_000
# Spark sorts fastest when the first column rarely ties. ``_slot`` is determined by the key and preserves date order.
SLOTTED_KEY = ("_slot", *LINE_KEY)


def order_day() -> Column:
    """Cast ``order_date``, which must be an ISO string or null, to a date."""
    return F.col("order_date").cast("date")


@dataclass(frozen=True)
class LinesByDay:
    """Order lines split by date skew.

    ``ordinary`` holds the non-skewed dates, each within one Spark partition, with a ``_slot`` sort key.
    ``crowded`` holds the skewed dates, or is None if there are none.
    """

    ordinary: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, lines: DataFrame, day_col: Column, row_counts: Counter[Day]
    ) -> "LinesByDay":
        """Split lines with ISO dates, given the ``count_lines_by_day`` result for ``day_col``."""
        skewed_days = {day for day, count in row_counts.items() if count > CROWDED_ROWS}
        is_skewed = is_in_dates(day_col, skewed_days) if skewed_days else F.lit(False)
        num_partitions = estimate_task_count(
            lines.sparkSession,
            sum(count for day, count in row_counts.items() if day not in skewed_days),
        )
        epoch_day = F.coalesce(F.unix_date(order_day()), F.lit(0)).cast("long")
        sort_key = F.shiftleft(epoch_day, 32) + F.hash(*LINE_KEY)
        non_skewed_df = (
            lines.where(~is_skewed)
            .repartition(num_partitions, "order_date")
            .withColumn("_slot", sort_key)
        )
        return cls(non_skewed_df, lines.where(is_skewed) if skewed_days else None)


def count_lines_by_day(
    lines: DataFrame, day_col: Column, source_columns: Sequence[str] = ("order_date",)
) -> Counter[Day]:
    """Count lines per day, evaluating ``day_col`` only once per distinct combination of ``source_columns``."""
    value_counts = lines.groupBy(*source_columns).count()
    return Counter(dict(value_counts.groupBy(day_col).agg(F.sum("count")).collect()))
