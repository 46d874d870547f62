"""Data quality checks and audits that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tillmere.columns import SOURCE_COLUMNS
from tillmere.operators.checks import combine_reports
from tillmere.plans import gold
from tillmere.plans.silver import get_current_lines
from tillmere.quality import (
    customers,
    loads,
    profiles,
    reconciliation,
    schemas,
    validation,
    values,
    versions,
)
from tillmere.sources import snapshot
from tillmere.sources.scratch import materialize, new_scratch_path


def bronze_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the bronze table against its source files."""
    return validation.validate_bronze(
        snapshot.bronze(spark, folder), snapshot.deliveries(spark, folder)
    )


def silver_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored silver table."""
    return validation.validate_silver(snapshot.silver(spark, folder))


def gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Build both gold tables from silver and validate them against it."""
    silver = snapshot.silver(spark, folder)
    sales = materialize(gold.shipments(silver), "sales")
    customer = materialize(
        gold.compute_customer_activity(silver, gold.latest_date(silver)), "customer"
    )
    return combine_reports(
        validation.validate_sales(sales, silver),
        validation.validate_customers(customer, silver),
    )


def column_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalized name of each header field, flagging collisions and invalid names."""
    return schemas.audit_header_names(snapshot.deliveries(spark, folder))


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column in each source file from all of its values."""
    return schemas.infer_field_types(snapshot.deliveries(spark, folder))


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged schema of all deliveries, flagging type conflicts between files."""
    return schemas.detect_schema_drift(snapshot.deliveries(spark, folder))


def schema_merge_read(spark: SparkSession, folder: str) -> DataFrame:
    """Write one batch per header, read the batches with schema merging, and profile column completeness."""
    table_path = new_scratch_path(spark, "batches")
    schemas.write_batches(snapshot.deliveries(spark, folder), table_path)
    return schemas.profile_completeness(schemas.read_batches(spark, table_path))


def date_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the parsed value or failure reason for each raw date string in bronze."""
    return loads.audit_dates(snapshot.bronze(spark, folder))


def date_recovery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report unparseable order dates in bronze and whether lenient parsing would recover them."""
    return loads.find_recoverable_dates(snapshot.bronze(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival delays and the number of affected partitions for each load."""
    return loads.summarize_late_arrivals(snapshot.bronze(spark, folder))


def delivery_resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, previously loaded and duplicate rows per load, flagging loads with no new rows."""
    return loads.count_resent_rows(snapshot.bronze(spark, folder))


def delivery_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each load's row count with its sender's baseline volume."""
    return loads.check_load_volumes(snapshot.bronze(spark, folder))


def delivery_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Split bronze into accepted and quarantine tables and report whether each loaded delivery passed."""
    return loads.gate_deliveries(
        snapshot.bronze(spark, folder),
        new_scratch_path(spark, "accepted"),
        new_scratch_path(spark, "quarantine"),
    )


def delivery_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source and bronze row counts for each delivery."""
    return reconciliation.reconcile_deliveries(
        snapshot.deliveries(spark, folder), snapshot.bronze(spark, folder)
    )


def layer_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order lines that are missing or stale in silver, by order date."""
    return reconciliation.reconcile_keys(
        snapshot.bronze(spark, folder), snapshot.silver(spark, folder)
    )


def silver_source_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """List the source deliveries for each silver partition."""
    return reconciliation.summarize_source_lineage(snapshot.bronze(spark, folder))


def partition_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges in which a country has no silver rows."""
    return reconciliation.find_country_gaps(snapshot.silver(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate line keys in silver and the cause of each."""
    return versions.find_duplicate_keys(snapshot.silver(spark, folder))


def line_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the changes made by each order line revision in bronze."""
    return versions.find_revisions(snapshot.bronze(spark, folder))


def incomplete_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find bronze rows that silver deduplication drops because a null in the key causes a collision."""
    return versions.find_null_key_collisions(snapshot.bronze(spark, folder))


def redated_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report order-product pairs with multiple order dates in silver and their double-counted sales."""
    return versions.find_redated_lines(
        get_current_lines(snapshot.silver(spark, folder))
    )


def customer_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers whose conflicting attributes produce multiple rows in the customer table."""
    return customers.find_attribute_conflicts(snapshot.silver(spark, folder))


def customer_name_split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer names that do not split correctly into first and last name."""
    return customers.find_name_split_errors(snapshot.silver(spark, folder))


def spelling_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs, cities and ship modes in silver that differ from another value only in case or whitespace."""
    columns = ["order_id", "customer_id", "product_id", "city", "ship_mode"]
    return values.find_spelling_variants(snapshot.silver(spark, folder), columns)


def sales_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find current order lines whose sales amount is an outlier for their product."""
    return values.find_sales_outliers(get_current_lines(snapshot.silver(spark, folder)))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for the source columns in bronze."""
    return profiles.profile_columns(snapshot.bronze(spark, folder), SOURCE_COLUMNS)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers, products, cities and order dates that appear in more than 1% of bronze rows."""
    return profiles.find_heavy_hitters(
        snapshot.bronze(spark, folder),
        ["customer_id", "product_id", "city", "order_date"],
    )


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sales quantiles of current order lines by category."""
    return profiles.estimate_sales_quantiles(
        get_current_lines(snapshot.silver(spark, folder))
    )
