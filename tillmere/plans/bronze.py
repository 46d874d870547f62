"""Bronze layer: raw delivered records with lineage columns, partitioned by order date."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.columns import (
    AUDIT_COLUMNS,
    CRITICAL_COLUMNS,
    DATE_COLUMNS,
    LINEAGE_COLUMNS,
    REPAIRED_FROM,
    PARTITION_COLUMNS,
    SOURCE_COLUMNS,
)
from tillmere.functions.csv_lines import field_count, has_valid_quoting
from tillmere.functions.dates import Day, source_date, timestamp_literal, utc_now
from tillmere.functions.names import folder_of
from tillmere.functions.numbers import total
from tillmere.operators.checks import CheckFailedError
from tillmere.operators.joins import null_safe_join
from tillmere.session import logged
from tillmere.sources.catalog import register
from tillmere.sources.deliveries import Deliveries
from tillmere.sources.folders import Location
from tillmere.sources.landing import read_landing
from tillmere.sources.ledger import get_loaded_folders, noting_folders
from tillmere.sources.lines import (
    NUMBER_PARSERS,
    QUARANTINE_SCHEMA,
    bronze_table,
    build_line_origin,
    get_repaired_bronze_table,
    get_quarantine_table,
    read_bronze,
)
from tillmere.sources.scratch import materialize, materialized
from tillmere.sources.tables import Table, collect_distinct_dates

log = logging.getLogger(__name__)

RESERVED_NAMES = {*LINEAGE_COLUMNS, *PARTITION_COLUMNS, *AUDIT_COLUMNS, REPAIRED_FROM}
ROWS_PER_FILE = 4_000_000
# Bronze journal key that records the quarantine path used by strict loads.
QUARANTINE_NOTE = "quarantine"


def bronze_rows(deliveries: Deliveries, loaded_at: Column) -> DataFrame:
    """Parse each non-blank line into a bronze row. Empty or missing fields and unparseable numbers become null."""
    return deliveries.lines().select(build_bronze_columns(deliveries, loaded_at))


def build_bronze_columns(deliveries: Deliveries, loaded_at: Column) -> list[Column]:
    """Build the projection for ``deliveries.lines()``: standard source columns, lineage, then any extra columns."""
    standard_cols = []
    for name in SOURCE_COLUMNS:
        raw_value = deliveries.value(name)
        standard_cols.append(
            (
                NUMBER_PARSERS[name](raw_value) if name in NUMBER_PARSERS else raw_value
            ).alias(name)
        )
    input_names = deliveries.column_names
    extra_cols = [
        deliveries.value(name).alias(_resolve_name_collision(name, input_names))
        for name in input_names
        if name not in SOURCE_COLUMNS
    ]
    return [
        *standard_cols,
        folder_of("file_path").alias("file_path"),
        loaded_at.alias("execution_datetime"),
        *extra_cols,
    ]


def get_order_days(bronze: DataFrame) -> set[Day]:
    """Return the partition dates of the bronze rows, parsing each distinct date string only once."""
    return collect_distinct_dates(
        bronze.select("order_date").distinct(), source_date("order_date")
    )


def not_loaded(deliveries: Deliveries, bronze: Table) -> Deliveries:
    """Return the files in folders not yet loaded into bronze. Warn about late-arriving files in loaded folders."""
    if bronze.is_new():
        return deliveries
    loaded_folders = get_loaded_folders(bronze)
    late_arrivals = deliveries.matching(
        loaded_folders, _is_in_folder() & (F.col("arrived_at") > F.col("loaded_at"))
    )
    if count := late_arrivals.files.count():
        log.warning(
            "skipping %d files that came after their folder was loaded; reload those deliveries",
            count,
        )
    return deliveries.matching(loaded_folders, _is_in_folder(), "left_anti")


@logged("bronze load")
def load_bronze(spark: SparkSession, source_path: str, bronze_path: str) -> None:
    """Append the new deliveries of a landing area to bronze, and register it as ``bronze.sales``."""
    days = append_new_deliveries(read_landing(spark, source_path), bronze_path)
    register(bronze_table(spark, bronze_path), "bronze", "sales", days)


@logged("bronze append")
def append_new_deliveries(deliveries: Deliveries, bronze_path: str) -> set[Day]:
    """Append the files in folders not yet loaded into bronze, and return the order dates written.

    The append is atomic, so rerunning after an interruption neither loses nor duplicates a delivery.
    """
    table = bronze_table(deliveries.spark, bronze_path).recover()
    new_deliveries = not_loaded(deliveries, table)
    loaded_at = timestamp_literal(utc_now())
    with noting_folders(table, new_deliveries, loaded_at):
        return table.append(bronze_rows(new_deliveries, loaded_at))


@logged("bronze reload")
def reload_deliveries(
    deliveries: Deliveries, bronze_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Replace the rows of every loaded delivery whose row count doesn't match its source files.

    Only partitions containing old or new rows of those deliveries are rewritten. If there is a quarantine table (by
    default, the one from the last strict load), its lines count as loaded and the reload is strict: previously
    repaired lines are quarantined again. Returns each stored ``file_path`` with its ``rows_before`` and whether it
    was ``reloaded``.
    """
    spark = deliveries.spark
    table = bronze_table(spark, bronze_path).recover()
    quarantine_path = quarantine_path or table.journal.noted(QUARANTINE_NOTE)
    quarantine = (
        get_quarantine_table(spark, quarantine_path).recover()
        if quarantine_path
        else None
    )
    stored_counts = materialize(
        table.read().groupBy("file_path", *PARTITION_COLUMNS).count(), "stored"
    )
    reconciliation = materialize(
        _compare_with_source(stored_counts, deliveries, table, quarantine), "folders"
    )

    mismatched = reconciliation.where("reloaded").select("folder")
    if not mismatched.isEmpty():
        reload_paths = mismatched.toDF("file_path")
        old_days = collect_distinct_dates(
            stored_counts.join(reload_paths, "file_path", "left_semi"),
            table.layout.stored_day(),
        )
        to_reload = deliveries.matching(mismatched, _is_in_folder())
        loaded_at = timestamp_literal(utc_now())
        split_context = _split_valid_and_rejected(
            to_reload, loaded_at, strictly=quarantine is not None
        )
        with noting_folders(table, to_reload, loaded_at), split_context as (
            valid_df,
            rejected_df,
        ):
            if quarantine:
                quarantine.rewrite(
                    quarantine.read()
                    .join(mismatched, _is_in_folder(), "left_anti")
                    .unionByName(rejected_df)
                )
            days = old_days | get_order_days(valid_df)
            unaffected_df = read_bronze(spark, bronze_path, days).join(
                reload_paths, "file_path", "left_anti"
            )
            table.rewrite(
                valid_df.unionByName(unaffected_df, allowMissingColumns=True), days
            )
    return reconciliation.select(
        F.col("folder").alias("file_path"), "reloaded", "rows_before"
    )


@logged("strict bronze load")
def load_strictly(
    deliveries: Deliveries, bronze_path: str, quarantine_path: str
) -> set[Day]:
    """Append valid lines from new deliveries to bronze, and quarantine invalid lines with a rejection reason.

    Each table only receives folders it has no rows from, so rerunning after an interruption catches up whichever
    table is behind. Returns the order dates written.
    """
    spark = deliveries.spark
    bronze = bronze_table(spark, bronze_path).recover()
    quarantine = get_quarantine_table(spark, quarantine_path).recover()
    bronze.journal.note(QUARANTINE_NOTE, Location(spark, quarantine_path).qualified())
    new_deliveries = not_loaded(deliveries, bronze)
    loaded_at = timestamp_literal(utc_now())
    with noting_folders(bronze, new_deliveries, loaded_at), _split_valid_and_rejected(
        new_deliveries, loaded_at
    ) as (valid_df, rejected_df):
        quarantine.append(
            rejected_df.join(
                _get_quarantined_folders(quarantine), _is_in_folder(), "left_anti"
            )
        )
        return bronze.append(valid_df)


def rejection_reason(deliveries: Deliveries) -> Column:
    """Return the first validation failure for a row of ``deliveries.lines()``, or null if the line is valid."""

    def has_parse_error(parsers: Mapping[str, Callable[[Column], Column]]) -> Column:
        values = {name: deliveries.value(name) for name in parsers}
        return reduce(
            or_,
            [
                values[name].isNotNull() & parse(values[name]).isNull()
                for name, parse in parsers.items()
            ],
        )

    return (
        F.when(~has_valid_quoting("line_text"), "bad_quoting")
        .when(field_count("line_text") != F.col("header_width"), "field_count")
        .when(
            reduce(or_, [deliveries.value(name).isNull() for name in CRITICAL_COLUMNS]),
            "missing_value",
        )
        .when(has_parse_error(NUMBER_PARSERS), "bad_number")
        .when(has_parse_error(dict.fromkeys(DATE_COLUMNS, source_date)), "bad_date")
    )


@logged("bronze compaction")
def compact_bronze(
    spark: SparkSession,
    bronze_path: str,
    target_path: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact the small files from incremental loads into one file per partition, or per ``rows_per_file`` rows.

    In-place compaction only rewrites partitions with too many files. With a different ``target_path``, all rows are
    copied there, which also partitions an unpartitioned extract. The run fails if the row count changes.
    """
    target = replace(
        bronze_table(spark, target_path or bronze_path),
        arrange=partial(_repartition_for_write, rows_per_file),
    )
    target.recover()
    if target.is_at(bronze_path):
        too_many_files = F.col("file_count") > F.ceil(
            F.col("row_count") / rows_per_file
        )
        days = collect_distinct_dates(
            summarize_partitions(target.read()).where(too_many_files),
            target.layout.stored_day(),
        )
        if not days:
            return
        write = target.rewrite
    else:
        days, write = None, target.replace
    df = read_bronze(spark, bronze_path, days)
    rows_before = df.count()
    write(df, days)
    if (rows_after := target.read(days).count()) != rows_before:
        raise CheckFailedError(
            f"compaction read {rows_before} rows, but wrote {rows_after}"
        )


def summarize_partitions(df: DataFrame) -> DataFrame:
    """Return row, load and file counts and total sales per partition. ``df`` must be a direct table scan."""
    grouped = df.groupBy(
        *PARTITION_COLUMNS,
        "execution_datetime",
        F.col("_metadata.file_name").alias("file"),
    )
    return (
        grouped.agg(F.count("*").alias("rows"), F.sum("sales").alias("sales"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("execution_datetime").alias("load_count"),
            total("sales").alias("sales_total"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def _is_in_folder() -> Column:
    return folder_of("file_path") == F.col("folder")


@contextmanager
def _split_valid_and_rejected(
    deliveries: Deliveries, loaded_at: Column, strictly: bool = True
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid rows for bronze and the rejected rows for quarantine, reading the lines only once."""
    is_valid = F.col("reason").isNull()
    accepted = F.when(
        is_valid, F.struct(build_bronze_columns(deliveries, loaded_at))
    ).alias("accepted")
    rejected = F.when(~is_valid, F.struct(QUARANTINE_SCHEMA.names)).alias("rejected")
    lines = deliveries.lines().withColumn(
        "reason", F.when(F.lit(strictly), rejection_reason(deliveries))
    )
    with materialized(lines.select(accepted, rejected), "sorted-out") as classified:
        yield tuple(
            classified.dropna(subset=name).select(f"{name}.*")
            for name in classified.columns
        )


def _compare_with_source(
    stored_counts: DataFrame,
    deliveries: Deliveries,
    bronze: Table,
    quarantine: Table | None,
) -> DataFrame:
    """Return each loaded ``folder`` with its ``rows_before`` and a ``reloaded`` flag set if it needs reloading."""
    counts = stored_counts.select(
        F.col("file_path").alias("folder"),
        "count",
        F.lit(0).alias("set_aside"),
        F.lit(False).alias("in_both"),
    )
    if quarantine:
        repaired = (
            get_repaired_bronze_table(bronze.spark, bronze.path)
            .read()
            .select(REPAIRED_FROM)
        )
        lines = quarantine.read().join(
            repaired, build_line_origin() == F.col(REPAIRED_FROM), "left"
        )
        counts = counts.union(
            lines.select(
                folder_of("file_path"),
                F.lit(0),
                F.lit(1),
                F.col(REPAIRED_FROM).isNotNull(),
            )
        )
    folder_counts = counts.groupBy("folder").agg(
        F.sum("count").alias("rows_before"),
        F.sum("set_aside").alias("set_aside"),
        F.max("in_both").alias("in_both"),
    )
    is_mismatched = (
        F.col("source_rows") != F.col("rows_before") + F.col("set_aside")
    ) | F.col("in_both")
    joined = folder_counts.join(
        deliveries.matching(folder_counts, _is_in_folder()).line_counts(),
        "folder",
        "left",
    )
    return joined.withColumn(
        "reloaded", F.col("source_rows").isNotNull() & is_mismatched
    )


def _get_quarantined_folders(quarantine: Table) -> DataFrame:
    return materialize(
        quarantine.read().select(folder_of("file_path").alias("folder")).distinct(),
        "quarantined",
    )


def _repartition_for_write(rows_per_file: int, rows: DataFrame) -> DataFrame:
    """Send each table partition to one task, salting large partitions by the number of files they need.

    The rows come directly from a file scan, so their ids are stable across task retries. Salting by row id rather
    than by content also distributes duplicate rows. The broadcast table has at most one row per calendar day.
    """
    file_counts = rows.groupBy(*PARTITION_COLUMNS).agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    large_partitions = F.broadcast(file_counts.where(F.col("_files") > 1))
    salted = null_safe_join(rows, large_partitions, PARTITION_COLUMNS, "left")
    salted = salted.withColumn(
        "_file", F.monotonically_increasing_id() % F.col("_files")
    )
    return salted.repartition(*PARTITION_COLUMNS, "_file").drop("_file", "_files")


def _resolve_name_collision(name: str, input_names: list[str]) -> str:
    """Return the input column name, prefixing a reserved name with ``source_`` until it is unique."""
    candidate = name
    while candidate in RESERVED_NAMES or (
        candidate != name and candidate in input_names
    ):
        candidate = f"source_{candidate}"
    return candidate
