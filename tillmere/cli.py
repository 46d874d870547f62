"""Build, maintain and query a medallion (bronze, silver, gold) data lake of retail order lines."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.functions.dates import days_between, parse_day, timestamp_literal
from tillmere.operators import checks
from tillmere.operators.inference import with_inferred_types
from tillmere.plans import (
    adoption,
    bronze,
    erasure,
    gold,
    mending,
    pipeline,
    retention,
    silver,
)
from tillmere.quality import loads, validation
from tillmere.session import build_session
from tillmere.sources.catalog import register
from tillmere.sources.folders import FILES_PER_BATCH, Location, join_path
from tillmere.sources.foreign import scan_by_schema, union_standardized_scans
from tillmere.sources.landing import read_landing
from tillmere.sources.lines import (
    bronze_table,
    read_bronze,
    read_silver,
    silver_table,
    stream_lines,
    stream_lines_once,
)
from tillmere.streaming import batches, customers, daily_sales, layers, monitors

QUERY_PACKAGES = ("plans", "quality", "reports", "models", "streaming")
MAX_DISPLAY_ROWS = 50

LINE_LAYERS = {"bronze": bronze_table, "silver": silver_table}

# Maps each streaming job to its source table and the function that builds its stream writer.
STREAMS = {
    "silver": (bronze_table, layers.maintain_silver),
    "sales": (silver_table, layers.maintain_sales),
    "customers": (silver_table, customers.maintain_customers),
    "daily-sales": (bronze_table, daily_sales.maintain_daily_sales),
    "quality": (bronze_table, monitors.watch_quality),
    "day-close": (bronze_table, monitors.close_days),
}
# These jobs would double-count rows replayed after a table rewrite.
AGGREGATING_STREAMS = ("quality", "day-close")


def run(
    spark: SparkSession,
    source: str,
    lake: str,
    *,
    stop_after: str = "gold",
    strict: bool = False,
) -> None:
    """Process new landing files through bronze, silver and gold, resuming any interrupted run."""
    pipeline.run_pipeline(read_landing(spark, source), lake, stop_after, strict)


def load_bronze(
    spark: SparkSession, source: str, bronze_path: str, *, quarantine: str | None = None
) -> None:
    """Append new deliveries to bronze, routing malformed records to the quarantine table if one is given."""
    if quarantine is None:
        bronze.load_bronze(spark, source, bronze_path)
    else:
        changed_days = bronze.load_strictly(
            read_landing(spark, source), bronze_path, quarantine
        )
        register(bronze_table(spark, bronze_path), "bronze", "sales", changed_days)


def load_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Merge all of bronze into silver, keeping silver rows that are no longer in bronze."""
    silver.load_silver(spark, bronze_path, silver_path)


def load_gold(
    spark: SparkSession, silver_path: str, gold_path: str, *, as_of: date | None = None
) -> None:
    """Publish the sales and customer tables as of the given date (default: the latest order date in silver)."""
    gold.load_gold(spark, silver_path, gold_path, as_of=as_of)


def reload(
    spark: SparkSession, source: str, bronze_path: str, *, quarantine: str | None = None
) -> None:
    """Reload duplicated or partially loaded bronze deliveries, in strict mode if a quarantine table is given."""
    _show(
        bronze.reload_deliveries(
            read_landing(spark, source), bronze_path, quarantine
        ).where("reloaded")
    )
    register(bronze_table(spark, bronze_path), "bronze", "sales")


def mend(spark: SparkSession, source: str, bronze_path: str, quarantine: str) -> None:
    """Replay quarantined records into bronze if normalizing their delimiter, number or date format fixes them."""
    changed_days = mending.replay_quarantine(
        read_landing(spark, source), bronze_path, quarantine
    )
    register(bronze_table(spark, bronze_path), "bronze", "sales", changed_days)


def gate(spark: SparkSession, bronze_path: str, accepted: str, held: str) -> None:
    """Split bronze into accepted and held tables, holding deliveries with critical nulls or unparseable dates."""
    _show(
        loads.gate_deliveries(read_bronze(spark, bronze_path), accepted, held).where(
            ~F.col("passed")
        )
    )


def compact(
    spark: SparkSession, bronze_path: str, *, target: str | None = None
) -> None:
    """Compact the small files in each bronze partition, in place or into a copy at the target path."""
    bronze.compact_bronze(spark, bronze_path, target)
    register(bronze_table(spark, target or bronze_path), "bronze", "sales")


def expire(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    keep_days: int = retention.RETENTION_DAYS,
) -> None:
    """Delete bronze deliveries that are past the retention period and fully merged into silver."""
    _show(
        retention.expire_deliveries(spark, bronze_path, silver_path, keep_days)
        .groupBy("status")
        .count()
    )
    register(bronze_table(spark, bronze_path), "bronze", "sales", ())


def erase(spark: SparkSession, requests: str, lake: str) -> None:
    """Null out customer names and postal codes in all layers for each customer_id in a Parquet table of requests."""
    paths = pipeline.Lake(spark, lake)
    _show(
        erasure.erase_customers(
            spark.read.parquet(requests),
            paths.bronze_path,
            paths.silver_path,
            paths.gold_path,
        )
    )
    paths.register_tables()


def upsert(
    spark: SparkSession, bronze_path: str, silver_path: str, loaded_since: datetime
) -> None:
    """Upsert bronze rows loaded at or after the given UTC timestamp into silver."""
    is_new = F.col("execution_datetime") >= timestamp_literal(loaded_since)
    silver.upsert_silver(read_bronze(spark, bronze_path).where(is_new), silver_path)
    register(silver_table(spark, silver_path), "silver", "sales")


def backfill(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    first: date,
    last: date,
    *,
    drop_missing: bool = False,
) -> None:
    """Backfill silver for an inclusive order date range. Rows missing from bronze are kept unless --drop-missing is set."""
    silver.backfill_silver(spark, bronze_path, silver_path, first, last, drop_missing)
    register(
        silver_table(spark, silver_path), "silver", "sales", days_between(first, last)
    )


def repair(spark: SparkSession, silver_path: str, *, target: str | None = None) -> None:
    """Remove duplicate and superseded rows from silver, in place or in a copy at the target path."""
    silver.repair_silver(spark, silver_path, target)
    register(silver_table(spark, target or silver_path), "silver", "sales")


def withdraw(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    loaded_at: datetime | None = None,
) -> None:
    """Roll back the given bronze load (default: the latest) from silver."""
    _show(
        silver.withdraw_load(spark, bronze_path, silver_path, loaded_at)
        .groupBy("change_type")
        .count()
    )
    register(silver_table(spark, silver_path), "silver", "sales")


def adopt(spark: SparkSession, layer: str, source: str, target: str) -> None:
    """Migrate an externally written bronze or silver table to a new table with standard column names and types."""
    adoption.adopt_table(source, LINE_LAYERS[layer](spark, target), layer)


def audit(spark: SparkSession, bronze_path: str, *, output: str | None = None) -> None:
    """List bronze partitions with undated rows or rows from another date. Also supports externally written tables."""
    audit_df = validation.audit_partitions(
        union_standardized_scans(spark, scan_by_schema(spark, bronze_path))
    )
    _show_or_write(audit_df.where(~F.col("passed")), output)


def refresh(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    first: date,
    last: date,
    changes: str,
) -> None:
    """Refresh gold for an order date range that changed in silver, and write the changed rows to a new directory."""
    if Location(spark, changes).exists():
        raise FileExistsError(f"{changes} exists already")
    changed_days = days_between(first, last)
    changed_sales_df = gold.refresh_sales(
        read_silver(spark, silver_path, changed_days), gold_path, changed_days
    )
    changed_sales_df.write.parquet(join_path(changes, "sales"))
    gold.upsert_customers(spark, silver_path, gold_path).write.parquet(
        join_path(changes, "customer")
    )
    gold.register_gold(spark, gold_path, changed_days)


def check(spark: SparkSession, source: str, lake: str, *, strict: bool = False) -> None:
    """Validate all layers. Fail on missing, duplicate or wrongly partitioned rows; with --strict, also on bad source data."""
    paths = pipeline.Lake(spark, lake)
    bronze_df = bronze_table(spark, paths.bronze_path).read_merged()
    silver_df = silver_table(spark, paths.silver_path).read_merged()
    report_df = checks.combine_reports(
        validation.validate_bronze(
            bronze_df, read_landing(spark, source), partitioned=True
        ),
        validation.validate_silver(silver_df, partitioned=True),
        validation.validate_sales(
            gold.get_sales_table(spark, paths.gold_path).read(), silver_df
        ),
        validation.validate_customers(
            gold.get_customer_table(spark, paths.gold_path).read(), silver_df
        ),
    )
    with batches.cached(report_df):
        _show(report_df)
        checks.enforce_checks(
            report_df, only=None if strict else pipeline.INTEGRITY_CHECKS
        )


def export(spark: SparkSession, gold_path: str, target: str) -> None:
    """Export both gold tables as CSV files to a new directory."""
    gold.export_tables(
        gold.get_sales_table(spark, gold_path).read(),
        gold.get_customer_table(spark, gold_path).read(),
        target,
    )


def convert(spark: SparkSession, source: str, target: str) -> None:
    """Convert CSV files of any schema to Parquet in a new directory, with normalized column names and inferred types."""
    with_inferred_types(read_landing(spark, source).records()).write.parquet(target)


def stream(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    checkpoint: str,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run a streaming job once on the available data, or continuously at a trigger interval such as '5 minutes'."""
    if job == "bronze":
        writer = layers.ingest_landing_files(spark, source, target, files_per_batch)
    else:
        get_source_table, build_writer = STREAMS[job]
        read_stream = (
            partial(stream_lines_once, checkpoint_path=checkpoint)
            if job in AGGREGATING_STREAMS
            else stream_lines
        )
        writer = build_writer(
            read_stream(
                get_source_table(spark, source), files_per_batch=files_per_batch
            ),
            target,
        )
    if every is None:
        batches.run_available_now(writer, checkpoint)
    else:
        batches.run_continuously(writer, checkpoint, every)


def query(
    spark: SparkSession, name: str, folder: str, *, output: str | None = None
) -> None:
    """Run a named query on a lake or snapshot, and preview the result or write it to a new Parquet directory."""
    _show_or_write(discover_queries()[name](spark, folder), output)


def sql(
    spark: SparkSession, lake: str, statement: str, *, output: str | None = None
) -> None:
    """Run SQL on a lake's bronze.sales, silver.sales, gold.sales and gold.customer, and show or store the result."""
    pipeline.Lake(spark, lake).register_tables()
    _show_or_write(spark.sql(statement), output)


COMMANDS = {
    "run": run,
    "bronze": load_bronze,
    "silver": load_silver,
    "gold": load_gold,
    "reload": reload,
    "mend": mend,
    "gate": gate,
    "compact": compact,
    "expire": expire,
    "erase": erase,
    "upsert": upsert,
    "backfill": backfill,
    "repair": repair,
    "withdraw": withdraw,
    "adopt": adopt,
    "audit": audit,
    "refresh": refresh,
    "check": check,
    "export": export,
    "convert": convert,
    "stream": stream,
    "query": query,
    "sql": sql,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillmere.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``. Keyword-only parameters become options."""
    arg_specs = {
        "stop_after": {"choices": pipeline.LAYERS},
        "layer": {"choices": list(LINE_LAYERS)},
        "job": {"choices": ["bronze", *STREAMS]},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        **dict.fromkeys(["strict", "drop_missing"], {"action": "store_true"}),
        **dict.fromkeys(["files_per_batch", "keep_days"], {"type": int}),
        **dict.fromkeys(["as_of", "first", "last"], {"type": parse_day}),
        **dict.fromkeys(
            ["loaded_since", "loaded_at"], {"type": datetime.fromisoformat}
        ),
    }
    parser = argparse.ArgumentParser(prog="tillmere", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command_name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            command_name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            name = parameter.name
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **arg_specs.get(name, {}),
                )
            else:
                subparser.add_argument(name, **arg_specs.get(name, {}))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command. Failures are logged and cause a non-zero exit status."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmere").setLevel(logging.INFO)
    COMMANDS[command](spark or build_session(f"tillmere {command}"), **args)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        _show(df)
    else:
        df.write.parquet(output)
