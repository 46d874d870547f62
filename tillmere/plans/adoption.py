"""Migrate an externally written bronze or silver table so that this pipeline can continue writing to it."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame

from tillmere.columns import PARTITION_COLUMNS
from tillmere.operators.checks import CheckFailedError
from tillmere.session import logged
from tillmere.sources.catalog import register
from tillmere.sources.folders import Location
from tillmere.sources.foreign import scan_by_schema, union_standardized_scans
from tillmere.sources.tables import Table


@logged("table adoption")
def adopt_table(source_path: str, table: Table, layer: str) -> None:
    """Copy a table into a new one with the standard schema and partitioning, and register it as ``<layer>.sales``.

    The source table isn't modified. The run fails if the row counts differ, or if the target already has rows from
    another source. Rerunning with the same source is idempotent.
    """
    spark = table.spark
    change_id = (
        "adoption-"
        + hashlib.sha256(Location(spark, source_path).qualified().encode()).hexdigest()[
            :16
        ]
    )
    if not table.recover().journal.noted(change_id):
        if table.days_of(change_id) is None and not table.read().isEmpty():
            raise FileExistsError(f"{table.path} has rows already")
        scans = scan_by_schema(spark, source_path)
        table.append(
            union_standardized_scans(spark, scans).drop(*PARTITION_COLUMNS), change_id
        )
        source_count = reduce(
            DataFrame.union, [scan.select() for scan in scans], spark.range(0).select()
        ).count()
        if source_count != (target_count := table.read().count()):
            raise CheckFailedError(
                f"adoption read {source_count} rows, but wrote {target_count}"
            )
        table.journal.note(change_id, "checked")
    register(table, layer, "sales")
