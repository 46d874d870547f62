"""Erase customer PII (names and postal codes) from every layer on request.

Orders and customer IDs are retained, so totals don't change. Source files, quarantined lines, exports, scratch space
and streaming state are outside the layers and must be expired or reset separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.functions.dates import Day, date_literal
from tillmere.functions.names import ascii_lower
from tillmere.plans.gold import get_customer_table, load_customers
from tillmere.session import logged
from tillmere.sources.lines import bronze_table, get_superseded_table, silver_table
from tillmere.sources.scratch import materialized
from tillmere.sources.tables import Table

LINE_PII_COLUMNS = ("customer_name", "postal_code")
CUSTOMER_PII_COLUMNS = ("customer_first_name", "customer_last_name")
ERASURE_REPORT_SCHEMA = "layer string, order_day date, erased_rows long"


@logged("customer erasure")
def erase_customers(
    requests: DataFrame, bronze_path: str, silver_path: str, gold_path: str
) -> DataFrame:
    """Null out PII for the customers in ``requests.customer_id``, ignoring ASCII case and surrounding spaces.

    Only partitions with PII to erase are rewritten, so a second run writes nothing and an interrupted run can be
    retried. The customer table is rebuilt if it is affected, because erasure may merge its rows. Rows superseded by
    merges and rows staged by interrupted jobs are also covered. Returns the ``erased_rows`` count for each affected
    ``layer`` and ``order_day``.
    """
    spark = requests.sparkSession
    bronze = bronze_table(spark, bronze_path)
    silver = silver_table(spark, silver_path)
    customers = get_customer_table(spark, gold_path)
    customer_ids = requests.select(
        _normalize_customer_id().alias("_erased_id")
    ).distinct()
    for table in (bronze, silver, customers):
        if not table.exists():
            raise FileNotFoundError(f"there is no table at {table.path}")

    with materialized(
        customer_ids.where(F.col("_erased_id") != ""), "requests"
    ) as customer_ids:
        erased_counts = {
            "bronze": _erase_values(bronze, customer_ids, LINE_PII_COLUMNS),
            "silver": _erase_values(silver, customer_ids, LINE_PII_COLUMNS),
        }
        _erase_values(get_superseded_table(silver), customer_ids, LINE_PII_COLUMNS)
        erased_counts["gold"] = _count_rows_to_erase(
            customers.recover(), customer_ids, CUSTOMER_PII_COLUMNS
        )
        if erased_counts["gold"]:
            load_customers(spark, silver_path, gold_path)
        for staged_table in customers.leftovers():
            _erase_values(staged_table, customer_ids, CUSTOMER_PII_COLUMNS)
    report_rows = [
        (layer, day, count)
        for layer, counts in erased_counts.items()
        for day, count in counts.items()
    ]
    return spark.createDataFrame(report_rows, ERASURE_REPORT_SCHEMA)


def _normalize_customer_id() -> Column:
    return ascii_lower(F.trim("customer_id"))


def _count_rows_to_erase(
    table: Table, customer_ids: DataFrame, pii_columns: Sequence[str]
) -> dict[Day, int]:
    day_col = table.layout.stored_day() if table.layout else date_literal(None)
    matched_df = (
        table.read()
        .dropna("all", subset=pii_columns)
        .join(
            customer_ids, _normalize_customer_id() == F.col("_erased_id"), "left_semi"
        )
    )
    return dict(matched_df.groupBy(day_col).count().collect())


def _erase_values(
    table: Table, customer_ids: DataFrame, pii_columns: Sequence[str]
) -> dict[Day, int]:
    """Null out the customers' PII in a table and its leftover staged data. Return the table's erased row counts by day."""
    if counts := _count_rows_to_erase(table.recover(), customer_ids, pii_columns):
        days = set(counts) if table.layout else None
        joined_df = table.read_merged(days).join(
            customer_ids, _normalize_customer_id() == F.col("_erased_id"), "left"
        )
        redacted_df = joined_df.withColumns(
            {
                name: F.when(F.col("_erased_id").isNull(), F.col(name))
                for name in pii_columns
            }
        )
        table.rewrite(redacted_df.drop("_erased_id"), days)
    for staged_table in table.leftovers():
        _erase_values(staged_table, customer_ids, pii_columns)
    return counts
