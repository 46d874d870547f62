"""Count the date spans that cover each report day."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.numbers import total


class DateSpan(NamedTuple):
    """A half-open date interval ``[start, end)``. A null start makes it empty; a null end makes it open-ended."""

    start: Column
    end: Column


def distinct_days_subquery(df: DataFrame, date_col: Column | str) -> Column:
    """Return a scalar subquery with a sorted array of distinct non-null dates. The date range bounds its size."""
    return (
        df.select(date_col)
        .toDF("day")
        .distinct()
        .agg(F.sort_array(F.collect_list("day")))
        .scalar()
    )


def count_covering_spans(
    df: DataFrame,
    key_cols: Sequence[str],
    spans: Mapping[str, DateSpan],
    report_days: Column,
    weight: Column,
) -> DataFrame:
    """Sum the weights of the rows whose span covers each report ``day``, per key and span type.

    A key is reported from the start of its first span onwards. Instead of a range join against every covered day,
    each span emits a positive delta at its start and a negative delta at its end. Deltas are aggregated per key and
    day before the shuffle, so the rows per key are bounded by the number of calendar days.
    """
    deltas = []
    for index, (start, end) in enumerate(spans.values()):
        is_nonempty = start.isNotNull() & (end.isNull() | (start < end))
        for day, delta in ((start, weight), (end, -weight)):
            deltas.append(
                F.struct(
                    F.when(is_nonempty, day).alias("day"),
                    F.lit(index).alias("kind"),
                    delta.alias("step"),
                )
            )
    daily_deltas = (
        df.select(*key_cols, F.inline(F.array(*deltas)))
        .where(F.col("day").isNotNull())
        .groupBy(*key_cols, "day")
        .agg(
            *[
                total(F.when(F.col("kind") == index, F.col("step"))).alias(name)
                for index, name in enumerate(spans)
            ]
        )
    )

    # Explode each key's first row into one extra row per report day; position 0 is the original delta row.
    day_window = Window.partitionBy(*key_cols).orderBy("day")
    days_to_report = F.filter(F.col("report_days"), lambda day: day >= F.col("day"))
    days = F.when(
        F.col("is_first"), F.array_prepend(days_to_report, F.col("day"))
    ).otherwise(F.array("day"))
    timeline = (
        daily_deltas.withColumn("is_first", F.row_number().over(day_window) == 1)
        .withColumn("report_days", report_days)
        .select(*key_cols, *spans, F.posexplode(days).alias("position", "day"))
    )
    is_delta = F.col("position") == 0
    running_totals = timeline.withColumns(
        {name: F.sum(F.when(is_delta, F.col(name))).over(day_window) for name in spans}
    )
    return running_totals.where(~is_delta).select(*key_cols, "day", *spans)
