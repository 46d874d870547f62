"""A sidecar ledger of the source folders ingested into a bronze table, so loads can find them without scanning bronze.

Each ledger write uses the ID of bronze's last append as its change ID. If that change is missing, because another
job appended rows or a load stopped before recording its folders, the ledger is backfilled from bronze once. It also
retains entries for expired deliveries so they aren't ingested again.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmere.columns import build_schema
from tillmere.sources.deliveries import Deliveries
from tillmere.sources.tables import ADDITION, Table

LEDGER_SCHEMA = build_schema(folder="string", loaded_at="timestamp_ntz")


def get_loaded_folders(bronze: Table) -> DataFrame:
    """Return each ``folder`` ingested into bronze with its latest ``loaded_at`` timestamp."""
    ledger = _get_ledger_table(bronze)
    if ledger.days_of(_get_last_append_id(bronze)) is None:
        bronze_loads_df = bronze.read().select("file_path", "execution_datetime")
        ledger.rewrite(
            _get_latest_loads(ledger.read().union(bronze_loads_df)),
            change=_get_last_append_id(bronze),
        )
    return _get_latest_loads(ledger.read())


@contextmanager
def noting_folders(
    bronze: Table, deliveries: Deliveries, loaded_at: Column
) -> Iterator[None]:
    """Record non-empty source folders in the ledger after the wrapped block loads them into bronze."""
    ledger = _get_ledger_table(bronze)
    if bronze.is_new() and not ledger.is_new():
        # Clear stale entries left by a previous table at the same path.
        ledger.rewrite(ledger.read().limit(0))
    was_up_to_date = (
        bronze.is_new() or ledger.days_of(_get_last_append_id(bronze)) is not None
    )
    bronze.journal.next_serial(ADDITION)
    yield
    if was_up_to_date:
        non_empty_folders_df = deliveries.line_counts().where(F.col("source_rows") > 0)
        ledger.append(
            non_empty_folders_df.select("folder", loaded_at.alias("loaded_at")),
            _get_last_append_id(bronze),
        )


def _get_ledger_table(bronze: Table) -> Table:
    return bronze.companion("folders", LEDGER_SCHEMA).recover()


def _get_last_append_id(bronze: Table) -> str:
    return f"{ADDITION}-{bronze.journal.noted(ADDITION)}"


def _get_latest_loads(loads_df: DataFrame) -> DataFrame:
    return loads_df.groupBy("folder").agg(F.max("loaded_at").alias("loaded_at"))
