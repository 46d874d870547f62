"""Run bronze, silver and gold as one pipeline that can resume after an interruption at any point.

The new files found by a run form one *load*. Its file manifest is written first, then a completion marker after each
layer. A run finishes any incomplete load before starting another. The cost of a load is proportional to the order
dates it affects; only the customer table is fully rebuilt.

The lake may contain data before its first load. That load then skips folders already in bronze, merges all of bronze
into silver and deduplicates silver. Silver and gold retain history that is no longer in bronze.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.columns import LINE_KEY, build_schema
from tillmere.functions.dates import Day, timestamp_literal, utc_now
from tillmere.operators import checks
from tillmere.plans.bronze import bronze_rows, not_loaded
from tillmere.plans.gold import get_customer_table, load_gold, get_sales_table
from tillmere.plans.silver import (
    merge_into_silver,
    find_missing_keys,
    with_silver_lineage,
)
from tillmere.quality.validation import (
    validate_bronze,
    validate_customers,
    validate_sales,
    validate_silver,
)
from tillmere.session import logged
from tillmere.sources.catalog import register
from tillmere.sources.deliveries import Deliveries
from tillmere.sources.folders import Location, join_path
from tillmere.sources.lines import (
    BRONZE_FOLDER,
    SILVER_FOLDER,
    bronze_table,
    read_bronze,
    silver_table,
)
from tillmere.sources.scratch import materialized
from tillmere.sources.tables import Table

LAYERS = ("bronze", "silver", "gold")
LOAD_NAME_FORMAT = "%Y%m%dT%H%M%S.%f"
FILES_SCHEMA = "file_path string"
KEY_SCHEMA = build_schema(**dict.fromkeys(LINE_KEY, "string"))

# These fail only if the pipeline lost, duplicated or misplaced rows. The other checks detect source data errors.
INTEGRITY_CHECKS = (
    "row_count",
    "unique_key",
    "kept_keys",
    "stored_partition",
    "metadata",
)


@dataclass(frozen=True)
class LoadRecord:
    """Persisted state of one load: a directory with its file manifest, validation reports and completion markers."""

    folder: Location

    @property
    def name(self) -> str:
        """The formatted load timestamp. Names sort chronologically."""
        return self.folder.name

    @property
    def loaded_at(self) -> datetime:
        """The ``execution_datetime`` of this load's bronze rows."""
        return datetime.strptime(self.name, LOAD_NAME_FORMAT)

    @property
    def files_path(self) -> str:
        """Path to this load's file manifest."""
        return (self.folder / "files").path

    @property
    def skipped_path(self) -> str:
        """Path to the manifest of any files the first load skipped because they were already in bronze."""
        return (self.folder / "skipped").path

    def is_first(self) -> bool:
        """Return whether this is the lake's first load."""
        return (self.folder / "first").exists()

    def report_path(self, layer: str) -> str:
        """Return the path to a layer's validation report."""
        return (self.folder / f"{layer}-checks").path

    def has_passed(self, stage: str) -> bool:
        """Return whether a stage (a layer, or ``files`` for the manifest) is complete."""
        return (self.folder / f"{stage}.done").exists()

    def mark_passed(self, stage: str) -> None:
        """Write the completion marker for a stage."""
        (self.folder / f"{stage}.done").write_text("")


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers and their load history under one root directory."""

    spark: SparkSession
    path: str

    @property
    def bronze_path(self) -> str:
        """Path to the bronze table."""
        return join_path(self.path, BRONZE_FOLDER)

    @property
    def silver_path(self) -> str:
        """Path to the silver table."""
        return join_path(self.path, SILVER_FOLDER)

    @property
    def gold_path(self) -> str:
        """Path to the directory containing both gold tables."""
        return join_path(self.path, "gold")

    def register_tables(self) -> None:
        """Register the current state of each existing table in the session catalog."""
        tables = {
            ("bronze", "sales"): bronze_table(self.spark, self.bronze_path),
            ("silver", "sales"): silver_table(self.spark, self.silver_path),
            ("gold", "sales"): get_sales_table(self.spark, self.gold_path),
            ("gold", "customer"): get_customer_table(self.spark, self.gold_path),
        }
        for (database, name), table in tables.items():
            if not table.is_new():
                register(table, database, name)

    def loads(self) -> list[LoadRecord]:
        """Return all recorded loads, oldest first."""
        return [
            load
            for load in map(LoadRecord, self._loads_folder.children())
            if load.has_passed("files")
        ]

    def start_load(self, deliveries: Deliveries) -> LoadRecord | None:
        """Record unprocessed files as a new load. Return None if there are none, unless this is the first load."""
        previous_loads = self.loads()
        new_files = deliveries.files.select("file_path").distinct()
        loaded_at = utc_now()
        if previous_loads:
            manifest_paths = [load.files_path for load in previous_loads]
            if Location(self.spark, previous_loads[0].skipped_path).exists():
                manifest_paths.append(previous_loads[0].skipped_path)
            processed_files = self.spark.read.schema(FILES_SCHEMA).parquet(
                *manifest_paths
            )
            new_files = new_files.join(processed_files, "file_path", "left_anti")
            if new_files.isEmpty():
                return None
            loaded_at = max(
                loaded_at, previous_loads[-1].loaded_at + timedelta(microseconds=1)
            )
        load = LoadRecord(self._loads_folder / loaded_at.strftime(LOAD_NAME_FORMAT))
        if not previous_loads:
            (load.folder / "first").write_text("")
            bronze = bronze_table(self.spark, self.bronze_path).recover()
            if not bronze.is_new():
                all_files = new_files
                new_files = (
                    not_loaded(deliveries, bronze).files.select("file_path").distinct()
                )
                all_files.subtract(new_files).write.parquet(load.skipped_path)
        new_files.write.parquet(load.files_path)
        load.mark_passed("files")
        return load

    def check_results(self, load: LoadRecord) -> DataFrame:
        """Combine a load's available validation reports, adding a ``layer`` column."""
        reports = [
            self.spark.read.parquet(load.report_path(layer)).select(
                F.lit(layer).alias("layer"), "*"
            )
            for layer in LAYERS
            if Location(self.spark, load.report_path(layer)).exists()
        ]
        return checks.combine_reports(*reports)

    @property
    def _loads_folder(self) -> Location:
        return Location(self.spark, self.path) / "loads"


@logged("pipeline")
def run_pipeline(
    deliveries: Deliveries,
    lake_path: str,
    stop_after: str = "gold",
    strict: bool = False,
) -> Lake:
    """Process all new files through bronze, silver and gold, validating and registering each layer.

    An error or failed integrity check blocks downstream layers; with ``strict``, any failed check does.
    ``stop_after`` ends the run at an earlier layer, for example to inspect bronze before anything is published.
    """
    lake = Lake(deliveries.spark, lake_path)
    layers = LAYERS[: LAYERS.index(stop_after) + 1]
    for load in lake.loads()[-1:]:
        _run_pending_layers(lake, load, deliveries, layers, strict)
        if not load.has_passed("gold"):
            return lake
    if load := lake.start_load(deliveries):
        _run_pending_layers(lake, load, deliveries, layers, strict)
    return lake


def _run_pending_layers(
    lake: Lake,
    load: LoadRecord,
    deliveries: Deliveries,
    layers: tuple[str, ...],
    strict: bool,
) -> None:
    steps = {
        "bronze": lambda: _run_bronze(lake, load, deliveries),
        "silver": lambda: _run_silver(lake, load),
        "gold": lambda: _run_gold(lake, _get_load_days(lake, load)),
    }
    for layer in layers:
        if load.has_passed(layer):
            continue
        with logged(f"{layer} layer of load {load.name}"):
            report = steps[layer]()
            report.write.mode("overwrite").parquet(load.report_path(layer))
            stored_report = lake.spark.read.schema(report.schema).parquet(
                load.report_path(layer)
            )
            checks.enforce_checks(
                stored_report, only=None if strict else INTEGRITY_CHECKS
            )
            load.mark_passed(layer)


def _get_load_days(lake: Lake, load: LoadRecord) -> set[Day]:
    """Return the order dates affected by a load. The first load also covers all pre-existing partitions."""
    bronze = bronze_table(lake.spark, lake.bronze_path)
    silver = silver_table(lake.spark, lake.silver_path)
    return (
        {*bronze.partitions(), *silver.partitions()}
        if load.is_first()
        else bronze.days_of(load.name)
    )


def _run_bronze(lake: Lake, load: LoadRecord, deliveries: Deliveries) -> DataFrame:
    deliveries_in_load = deliveries.matching(
        lake.spark.read.schema(FILES_SCHEMA).parquet(load.files_path), "file_path"
    )
    table = bronze_table(lake.spark, lake.bronze_path).recover()
    loaded_at = timestamp_literal(load.loaded_at)
    days = table.append(bronze_rows(deliveries_in_load, loaded_at), change=load.name)
    register(table, "bronze", "sales", days)
    loaded_df = table.read(days).where(F.col("execution_datetime") == loaded_at)
    return validate_bronze(
        loaded_df, deliveries_in_load, every_delivery=True, partitioned=True
    )


def _run_silver(lake: Lake, load: LoadRecord) -> DataFrame:
    table = silver_table(lake.spark, lake.silver_path).recover()
    days = _get_load_days(lake, load)
    bronze_df = read_bronze(lake.spark, lake.bronze_path, days)
    if not load.is_first():
        bronze_df = bronze_df.where(
            F.col("execution_datetime") == timestamp_literal(load.loaded_at)
        )
    lost_keys_table = Table(
        lake.spark, (load.folder / "lost-lines").path, KEY_SCHEMA
    ).recover()
    with _track_lost_keys(table, days, lost_keys_table):
        merge_into_silver(with_silver_lineage(bronze_df), table.path, utc_now(), days)
    register(table, "silver", "sales", days)
    return checks.combine_reports(
        validate_silver(table.read_merged(days), partitioned=True),
        checks.run_checks(
            lost_keys_table.read(), {("kept_keys", "silver"): F.count("*")}
        ),
    )


@contextmanager
def _track_lost_keys(silver: Table, days: set[Day], lost: Table) -> Iterator[None]:
    """Record keys dropped from silver during the block. Keys lost by earlier attempts stay in ``lost`` until restored."""
    if not silver.partitions(days):
        yield
        return
    with materialized(
        silver.read(days).select(*LINE_KEY).unionByName(lost.read()), "keys"
    ) as expected_keys:
        yield
        lost.replace(find_missing_keys(expected_keys, silver.read(days)))


def _run_gold(lake: Lake, days: set[Day]) -> DataFrame:
    load_gold(lake.spark, lake.silver_path, lake.gold_path, days)
    affected_silver_df = silver_table(lake.spark, lake.silver_path).read(days)
    return checks.combine_reports(
        validate_sales(
            get_sales_table(lake.spark, lake.gold_path).read(days), affected_silver_df
        ),
        validate_customers(
            get_customer_table(lake.spark, lake.gold_path).read(), affected_silver_df
        ),
    )
