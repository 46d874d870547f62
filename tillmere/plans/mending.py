"""Repair and replay quarantined lines that have only formatting errors.

Handles semicolon delimiters, spaces around numbers, decimal commas, thousands separators, and dates that are unpadded,
dot-separated, ISO-formatted or include a time. Values are never guessed: truncated, incomplete or ambiguous lines stay
in quarantine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.columns import DATE_COLUMNS, REPAIRED_FROM
from tillmere.functions.csv_lines import normalize_delimiter
from tillmere.functions.dates import Day, in_source_form, timestamp_literal, utc_now
from tillmere.functions.numbers import with_decimal_point
from tillmere.plans.bronze import build_bronze_columns, get_order_days, rejection_reason
from tillmere.session import logged
from tillmere.sources.deliveries import ArchivedDeliveries, Deliveries, evaluate_once
from tillmere.sources.lines import (
    build_line_origin,
    get_repaired_bronze_table,
    get_quarantine_table,
)
from tillmere.sources.scratch import materialized

COLUMN_REPAIRS = {
    "row_id": F.trim,
    "sales": with_decimal_point,
    **dict.fromkeys(DATE_COLUMNS, in_source_form),
}


@dataclass(frozen=True)
class RepairedDeliveries(ArchivedDeliveries):
    """Deliveries with numbers and dates normalized to the expected source format where possible."""

    def lines(self) -> DataFrame:
        get_raw_value = super().value
        repaired_struct = F.struct(
            *[
                repair(get_raw_value(name)).alias(name)
                for name, repair in COLUMN_REPAIRS.items()
            ]
        )
        return super().lines().withColumn("mended", evaluate_once(repaired_struct))

    def value(self, name: str) -> Column:
        return F.col("mended")[name] if name in COLUMN_REPAIRS else super().value(name)


def repair_quarantined_rows(
    deliveries: Deliveries, quarantined_df: DataFrame, loaded_at: Column
) -> DataFrame:
    """Return bronze rows for the quarantined lines that pass strict validation after repair.

    ``deliveries`` supplies the headers. ``mended_from`` identifies each row's source file and line.
    """
    file_headers = deliveries.matching(
        quarantined_df.select("file_path").distinct(), "file_path"
    ).headers
    headers = file_headers.select(
        F.col("file_path").alias("file_id"), "file_path", "header_line"
    ).distinct()
    line_text = F.when(
        F.col("reason") == "field_count", normalize_delimiter("line_text")
    ).otherwise(F.col("line_text"))
    repaired_deliveries = RepairedDeliveries(
        headers,
        quarantined_df.select(
            F.col("file_path").alias("file_id"), "line_id", line_text.alias("line_text")
        ),
    )
    valid_df = repaired_deliveries.lines().where(
        rejection_reason(repaired_deliveries).isNull()
    )
    return valid_df.select(
        *build_bronze_columns(repaired_deliveries, loaded_at),
        build_line_origin().alias(REPAIRED_FROM),
    )


@logged("quarantine replay")
def replay_quarantine(
    deliveries: Deliveries, bronze_path: str, quarantine_path: str
) -> set[Day]:
    """Move repairable lines from quarantine to bronze and return their order dates.

    Lines already in bronze are skipped, so retrying an interrupted run neither loses nor duplicates rows.
    """
    spark = deliveries.spark
    bronze = get_repaired_bronze_table(spark, bronze_path).recover()
    quarantine = get_quarantine_table(spark, quarantine_path).recover()
    with materialized(
        repair_quarantined_rows(
            deliveries, quarantine.read(), timestamp_literal(utc_now())
        ),
        "mended",
    ) as repaired_df:
        if days := get_order_days(repaired_df):
            already_replayed_df = bronze.read(days).dropna(subset=REPAIRED_FROM)
            bronze.append(
                repaired_df.join(already_replayed_df, REPAIRED_FROM, "left_anti").to(
                    repaired_df.schema
                )
            )
            is_replayed = build_line_origin() == F.col(REPAIRED_FROM)
            quarantine.rewrite(
                quarantine.read().join(
                    repaired_df.select(REPAIRED_FROM), is_replayed, "left_anti"
                )
            )
    return days
