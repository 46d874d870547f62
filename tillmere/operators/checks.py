"""Data quality checks that return their results as DataFrames.

A report has one row per ``check_name`` and ``target``, with the number of ``violations`` and whether it ``passed``.
A failed check never stops the others; use ``enforce_checks`` to raise on failures.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.functions.names import column

log = logging.getLogger(__name__)

# Maps (check name, target) to an aggregate or literal expression for the violation count.
Checks = Mapping[tuple[str, str], Column]


class CheckFailedError(Exception):
    """Raised when a table fails an enforced data quality check."""


def run_checks(df: DataFrame, checks: Checks) -> DataFrame:
    """Evaluate all checks in a single pass and return the report."""
    counts = df.agg(
        *[
            expr.cast("bigint").alias(f"count_{index}")
            for index, expr in enumerate(checks.values())
        ]
    )
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(target).alias("target"),
            F.col(count_col).alias("violations"),
        )
        for (name, target), count_col in zip(checks, counts.columns)
    ]
    return counts.select(F.inline(F.array(*results))).withColumn(
        "passed", F.col("violations") == 0
    )


def not_null(columns: Sequence[str]) -> dict[tuple[str, str], Column]:
    """Build checks that count the nulls in each column."""
    return {("not_null", name): F.count_if(column(name).isNull()) for name in columns}


def build_required_column_checks(
    df: DataFrame, columns: Sequence[str], check_name: str
) -> dict[tuple[str, str], Column]:
    """Build checks that report one violation per missing column."""
    return {(check_name, name): F.lit(int(name not in df.columns)) for name in columns}


def snake_case(df: DataFrame, target: str) -> dict[tuple[str, str], Column]:
    """Build a check that counts column names with a space, an uppercase letter or no lowercase letter."""
    return {
        ("snake_case", target): F.lit(
            sum(" " in name or not name.islower() for name in df.columns)
        )
    }


def check_unique(
    df: DataFrame, key_cols: Sequence[str], check_name: str, target: str
) -> DataFrame:
    """Return a report with the number of duplicated keys, treating nulls as equal."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_copies"))
    return run_checks(
        key_counts, {(check_name, target): F.count_if(F.col("_copies") > 1)}
    )


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Union multiple check reports."""
    return reduce(DataFrame.unionByName, reports)


def enforce_checks(report: DataFrame, only: Collection[str] | None = None) -> None:
    """Raise ``CheckFailedError`` if a check failed. If ``only`` is set, failures of other checks are just logged."""
    errors = []
    for check in sorted(report.where(~F.col("passed")).collect()):
        message = f"{check.check_name} on {check.target}: {check.violations} violations"
        if only is None or check.check_name in only:
            errors.append(message)
        else:
            log.warning(message)
    if errors:
        raise CheckFailedError("; ".join(errors))
