"""Post-load validation for each layer. See ``operators.checks`` for the report format."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.columns import (
    CRITICAL_COLUMNS,
    LINE_KEY,
    LINEAGE_COLUMNS,
    PARTITION_COLUMNS,
    SHIPMENT_COLUMNS,
)
from tillmere.functions.dates import date_parts, iso_date, source_date
from tillmere.functions.numbers import total
from tillmere.operators import checks
from tillmere.sources.deliveries import Deliveries


def validate_bronze(
    bronze: DataFrame,
    deliveries: Deliveries,
    critical_columns: Sequence[str] = CRITICAL_COLUMNS,
    every_delivery: bool = False,
    partitioned: bool = False,
) -> DataFrame:
    """Check for source row count mismatches, nulls in critical columns, undated rows and missing lineage columns.

    Rows are counted per delivery so that a duplicate load cannot mask a partial one. Archived folders are excluded
    from the comparison, as are folders not yet loaded unless ``every_delivery`` is set. If ``partitioned`` is set,
    also check that rows with a valid order date are stored in the matching partition.
    """
    undated_count = F.count_if(source_date("order_date").isNull())
    row_checks = checks.not_null(critical_columns) | {
        ("partition", name): undated_count for name in PARTITION_COLUMNS
    }
    if partitioned:
        row_checks["stored_partition", "bronze"] = F.count_if(
            _is_in_wrong_partition(bronze, source_date)
        )
    violation_columns = {
        check: f"faults_{index}" for index, check in enumerate(row_checks)
    }
    folder = (
        F.col("file_path")
        if "file_path" in bronze.columns
        else F.lit(None).cast("string")
    )
    bronze_counts = bronze.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("bronze_rows"),
        *[row_checks[check].alias(name) for check, name in violation_columns.items()],
    )
    folder_counts = bronze_counts.join(
        deliveries.line_counts(), "folder", "full" if every_delivery else "left"
    )
    row_count_diff = F.abs(F.coalesce("bronze_rows", F.lit(0)) - F.col("source_rows"))
    return checks.run_checks(
        folder_counts,
        {("row_count", "bronze"): total(row_count_diff)}
        | {check: total(name) for check, name in violation_columns.items()}
        | checks.build_required_column_checks(bronze, LINEAGE_COLUMNS, "metadata"),
    )


def validate_silver(silver: DataFrame, partitioned: bool = False) -> DataFrame:
    """Check column naming, lineage columns, line key uniqueness and, if ``partitioned``, partition placement."""
    line_checks = checks.snake_case(
        silver, "silver"
    ) | checks.build_required_column_checks(silver, LINEAGE_COLUMNS, "metadata")
    line_checks["unique_key", "silver"] = F.count_if(F.col("copies") > 1)
    if partitioned:
        line_checks["stored_partition", "silver"] = total("misplaced")
    misplaced_count = F.count_if(_is_in_wrong_partition(silver, iso_date)).alias(
        "misplaced"
    )
    return checks.run_checks(
        silver.groupBy(*LINE_KEY).agg(F.count("*").alias("copies"), misplaced_count),
        line_checks,
    )


def audit_partitions(bronze: DataFrame) -> DataFrame:
    """Count total rows, rows without a valid order date and misplaced rows in each year/month/day partition.

    Raises an error if any of the three partition columns is missing.
    """
    checks.enforce_checks(
        checks.run_checks(
            bronze.limit(0),
            checks.build_required_column_checks(bronze, PARTITION_COLUMNS, "partition"),
        )
    )
    counts = bronze.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(source_date("order_date").isNull()).alias("undated_rows"),
        F.count_if(_is_in_wrong_partition(bronze, source_date)).alias("misplaced_rows"),
    )
    return counts.withColumn(
        "passed", F.col("undated_rows") + F.col("misplaced_rows") == 0
    )


def validate_sales(sales: DataFrame, silver: DataFrame) -> DataFrame:
    """Check the sales table for missing silver orders, null order IDs or dates, and duplicate rows."""
    shipment_counts = sales.groupBy(*SHIPMENT_COLUMNS).count()
    row_checks = {
        ("not_null", "sales"): total(
            F.when(F.col("order_id").isNull(), F.col("count"))
        ),
        ("partition", "sales"): total(
            F.when(F.col("order_date").isNull(), F.col("count"))
        ),
        ("duplicate", "sales"): F.count_if(F.col("count") > 1),
    }
    missing_order_count = F.count_if(
        F.col("order_id").isNotNull() & (F.col("gold_rows") == 0)
    )
    rows_per_order = _count_gold_rows_per_id(sales, silver, "order_id")
    return checks.combine_reports(
        checks.run_checks(
            rows_per_order, {("row_count", "sales"): missing_order_count}
        ),
        checks.run_checks(shipment_counts, row_checks),
    )


def validate_customers(customers: DataFrame, silver: DataFrame) -> DataFrame:
    """Check the customer table for missing silver customers, null IDs and duplicate IDs."""
    has_id = F.col("customer_id").isNotNull()
    gold_rows = F.col("gold_rows")
    id_checks = {
        ("row_count", "customer"): F.count_if(has_id & (gold_rows == 0)),
        ("not_null", "customer"): total(F.when(~has_id, gold_rows)),
        ("duplicate", "customer"): F.count_if(has_id & (gold_rows > 1)),
    }
    return checks.run_checks(
        _count_gold_rows_per_id(customers, silver, "customer_id"), id_checks
    )


def _is_in_wrong_partition(
    df: DataFrame, parse_date: Callable[[str], Column]
) -> Column:
    """Return a predicate for rows with a valid order date but mismatched or missing partition values."""
    order_date = parse_date("order_date")
    partition_values = [
        F.col(name) if name in df.columns else F.lit(None) for name in PARTITION_COLUMNS
    ]
    return order_date.isNotNull() & (
        F.array(*date_parts(order_date).values())
        != F.array(*partition_values).cast("array<int>")
    )


def _count_gold_rows_per_id(
    gold: DataFrame, silver: DataFrame, id_column: str
) -> DataFrame:
    all_ids = gold.select(id_column, F.lit(1).alias("in_gold")).union(
        silver.select(id_column, F.lit(0))
    )
    return all_ids.groupBy(id_column).agg(F.sum("in_gold").alias("gold_rows"))
