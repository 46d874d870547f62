"""Schema audits for source files: header names, type inference and schema drift."""

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillmere.functions.names import STRICT_SNAKE_CASE, column
from tillmere.functions.numbers import has_leading_zero, total, type_name, type_width
from tillmere.sources.deliveries import Deliveries, header_id, normalize_header_names
from tillmere.sources.folders import Location, join_path
from tillmere.sources.scratch import materialize, temporary_path
from tillmere.sources.tables import CONCURRENT_WRITES

# Normalized names never contain spaces, so this cannot collide with a source column.
BATCH_COLUMN = "batch id"


def audit_header_names(deliveries: Deliveries) -> DataFrame:
    """Return each header field's normalized name, flagging invalid snake case and collisions within a file."""
    name_window = Window.partitionBy("file_id", "column_name")
    return deliveries.header_fields().select(
        "file_id",
        "field_no",
        "header_name",
        "column_name",
        F.col("column_name").rlike(STRICT_SNAKE_CASE).alias("is_snake_case"),
        (F.count("*").over(name_window) > 1).alias("collides"),
    )


def infer_field_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type that fits all values per file and field, and count values that would lose leading zeros."""
    return _profile_fields(deliveries).select(
        "file_id",
        "field_no",
        "header_name",
        F.coalesce("filled_count", F.lit(0)).alias("filled_count"),
        type_name("type_width").alias("inferred_type"),
        F.coalesce("leading_zero_count", F.lit(0)).alias("leading_zero_count"),
    )


def detect_schema_drift(deliveries: Deliveries) -> DataFrame:
    """Report each column's file count, first and last arrival, and merged type, flagging type conflicts between files."""
    per_file = _profile_fields(deliveries).groupBy(
        "file_id", "arrived_at", "column_name"
    )
    return (
        per_file.agg(F.min_by("type_width", "field_no").alias("type_width"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            type_name(F.max("type_width")).alias("merged_type"),
            (~F.min("type_width").eqNullSafe(F.max("type_width"))).alias(
                "type_conflict"
            ),
        )
    )


def write_batches(deliveries: Deliveries, table_path: str) -> None:
    """Write one Parquet batch per distinct header, containing only that header's columns as strings.

    A write supports only one schema, so there is one write per set of normalized column names, regardless of header
    spelling or order. Rows are first parsed and staged by schema in a single pass, and the schemas are fetched to the
    driver in small chunks. Headers with no data rows produce no batch.
    """
    spark = deliveries.spark
    headers = deliveries.headers.select(
        header_id().alias("header_id"), normalize_header_names().alias("names")
    ).distinct()
    schemas = headers.withColumn("columns", F.array_sort(F.array_distinct("names")))
    schemas = materialize(
        schemas.withColumn("schema_id", F.md5(F.to_json("columns"))), "layouts"
    )
    field_indices = F.transform(
        "columns", lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    lines = deliveries.lines().join(
        schemas.select("header_id", "schema_id", field_indices.alias("places")),
        "header_id",
    )
    values = F.transform("places", lambda index: F.get("fields", index)).alias("values")
    with temporary_path(spark, "lines") as staging_path, ThreadPoolExecutor(
        CONCURRENT_WRITES
    ) as pool:
        lines.select("schema_id", "header_id", values).write.partitionBy(
            "schema_id"
        ).parquet(staging_path)

        def write_schema_batches(schema_row: Row) -> None:
            partition_dir = (
                Location(spark, staging_path) / f"schema_id={schema_row.schema_id}"
            )
            if partition_dir.exists():
                staged_rows = spark.read.schema(
                    "header_id string, values array<string>"
                ).parquet(partition_dir.path)
                value_columns = [
                    F.get("values", index).alias(name)
                    for index, name in enumerate(schema_row.columns)
                ]
                writer = staged_rows.select(
                    F.col("header_id").alias(BATCH_COLUMN), *value_columns
                ).write.partitionBy(BATCH_COLUMN)
                writer.mode("append").parquet(
                    join_path(table_path, f"columns-{schema_row.schema_id}")
                )

        for schema_chunk in batched(
            schemas.select("schema_id", "columns").distinct().toLocalIterator(),
            CONCURRENT_WRITES,
        ):
            list(pool.map(write_schema_batches, schema_chunk))


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all batches with schema merging, matching columns by name and filling missing columns with nulls."""
    if not Location(spark, table_path).children():
        return spark.range(0).select()
    return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
        table_path
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return non-null, null and exact distinct counts for each column of an all-string DataFrame."""
    names = F.lit(df.columns).cast("array<string>")
    values = F.array(*map(column, df.columns)).cast("array<string>")
    value_counts = (
        df.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    return value_counts.groupBy(
        F.get(names, F.col("position")).alias("column_name")
    ).agg(
        total(F.when(F.col("value").isNotNull(), F.col("count"))).alias("filled_rows"),
        total(F.when(F.col("value").isNull(), F.col("count"))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
    )


def _profile_fields(deliveries: Deliveries) -> DataFrame:
    """Return each header field with its value statistics, which are null if the field has no non-null values."""
    fields = deliveries.lines().select(
        "file_id", F.posexplode("fields").alias("position", "value")
    )
    non_null_values = fields.dropna(subset="value")
    field_stats = non_null_values.groupBy(
        "file_id", (F.col("position") + 1).alias("field_no")
    ).agg(
        F.count("*").alias("filled_count"),
        F.max(type_width("value")).alias("type_width"),
        F.count_if(has_leading_zero("value")).alias("leading_zero_count"),
    )
    return deliveries.header_fields().join(field_stats, ["file_id", "field_no"], "left")
