"""Register tables in the Spark catalog so they can be queried with SQL."""

import logging
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillmere.functions.dates import Day
from tillmere.functions.names import quote_identifier
from tillmere.session import logged, settings
from tillmere.sources.folders import Location, join_path
from tillmere.sources.scratch import is_scratch_path
from tillmere.sources.tables import NULL_PARTITION, Table

log = logging.getLogger(__name__)


@logged("catalog registration")
def register(
    table: Table, database: str, name: str, changed_days: Collection[Day] | None = None
) -> str:
    """Create or update the external table ``database.name`` to match the files on storage; return its qualified name.

    If the table is already registered, only ``changed_days`` are scanned for new partitions and columns. Registration
    is idempotent. A scratch table never replaces a persistent table of the same name; it gets the prefix ``trial_``.
    """
    spark = table.spark
    full_name = f"{quote_identifier(database)}.{quote_identifier(name)}"
    location = Location(spark, table.path).qualified()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    existing_location = _get_table_location(spark, full_name)
    if (
        existing_location
        and is_scratch_path(location)
        and not is_scratch_path(existing_location)
    ):
        log.warning("%s stays at %s", full_name, existing_location)
        return register(table, database, f"trial_{name}", changed_days)

    is_registered = existing_location is not None and location in (
        existing_location,
        unquote(existing_location),
    )
    existing_columns = dict(spark.table(full_name).dtypes) if is_registered else {}
    if is_registered and changed_days is not None:
        columns = existing_columns | _get_column_types(table, changed_days)
    else:
        columns = _get_column_types(table, None)
    if columns != existing_columns:
        _create_external_table(table, full_name, columns, location)
    if columns == existing_columns and changed_days is not None:
        _register_partitions(table, full_name, changed_days)
    else:
        refresh(spark, full_name, partitioned=table.layout is not None)
    return full_name


@logged("catalog refresh")
def refresh(spark: SparkSession, name: str, partitioned: bool = True) -> None:
    """Refresh a registered table's metadata to pick up new partitions and files."""
    if partitioned:
        with settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


@logged("catalog refresh")
def _register_partitions(table: Table, name: str, days: Collection[Day]) -> None:
    def build_partition_clause(partition_path: str) -> str:
        segments = [
            segment.split("=")
            for segment in partition_path.split("/")[-len(table.layout.columns) :]
        ]
        spec = ", ".join(
            f"{key} = {'NULL' if value == NULL_PARTITION else _quote_sql_string(value)}"
            for key, value in segments
        )
        return f"PARTITION ({spec}) LOCATION {_quote_sql_string(join_path(root, *map('='.join, segments)))}"

    root = Location(table.spark, table.path).qualified()
    if partition_paths := table.partitions(days).values():
        table.spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, partition_paths))}"
        )
    table.spark.catalog.refreshTable(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_column_types(table: Table, days: Collection[Day] | None) -> dict[str, str]:
    partition_columns = table.layout.columns if table.layout else ()
    partition_types = {
        name: table.schema[name].dataType.simpleString() for name in partition_columns
    }
    return dict(table.read_merged(days).dtypes) | partition_types


def _get_table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    location_rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .where(F.col("col_name") == "Location")
        .collect()
    )
    if not location_rows:
        raise ValueError(f"{name} is a view")
    return location_rows[-1].data_type.rstrip("/")


def _create_external_table(
    table: Table, name: str, columns: dict[str, str], location: str
) -> None:
    spark = table.spark
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is a managed table; defining it anew would delete its data"
            )
        spark.sql(f"DROP TABLE {name}")
    schema_ddl = ", ".join(
        f"{quote_identifier(column)} {data_type}"
        for column, data_type in columns.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.layout.columns)})" if table.layout else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
    )
