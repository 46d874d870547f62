"""Audits of how silver's customer names and attributes map to the customer table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.columns import CUSTOMER_KEY
from tillmere.functions.csv_lines import is_blank
from tillmere.functions.names import first_name, last_name, text_after_last_name
from tillmere.plans.gold import select_customer_orders


def find_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Return customers with multiple rows in the customer table, with the distinct value count of each attribute."""
    gold_rows = (
        select_customer_orders(silver)
        .select(*CUSTOMER_KEY)
        .dropna(subset="customer_id")
        .distinct()
    )
    # Wrap columns in a struct so that count_distinct counts null as a value.
    variant_counts = gold_rows.groupBy("customer_id").agg(
        F.count("*").alias("gold_rows"),
        F.count_distinct(F.struct("customer_first_name", "customer_last_name")).alias(
            "name_variants"
        ),
        F.count_distinct(F.struct("segment")).alias("segment_variants"),
        F.count_distinct(F.struct("country")).alias("country_variants"),
    )
    return variant_counts.where(F.col("gold_rows") > 1)


def find_name_split_errors(silver: DataFrame) -> DataFrame:
    """Return names that lose words or produce an empty first or last name when split on spaces."""
    name_column = "customer_name"
    name_parts = {
        "customer_first_name": first_name(name_column),
        "customer_last_name": last_name(name_column),
        "lost_text": text_after_last_name(name_column),
    }
    issue = (
        F.when(name_parts["customer_first_name"] == "", "empty_first")
        .when(name_parts["customer_last_name"] == "", "empty_last")
        .when(~is_blank(name_parts["lost_text"]), "lost_words")
    )
    split_errors = (
        silver.where(issue.isNotNull())
        .groupBy(name_column)
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )
    return split_errors.withColumns(name_parts | {"issue": issue}).select(
        name_column, *name_parts, "issue", "customer_count"
    )
