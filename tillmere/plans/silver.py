"""Silver layer: the latest version of every order line, with standardized column names and ISO dates.

A line is keyed by order, product and order date, and its latest version has the highest ``row_id``. Because
the order date is part of the key, all versions of a line share a partition in both layers. Every job here therefore
reads and writes only the date partitions it needs.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmere.columns import DATE_COLUMNS, LINE_KEY, SOURCE_COLUMNS, VERSION_ORDER
from tillmere.functions.dates import (
    Day,
    days_between,
    is_in_dates,
    iso_date,
    month_start,
    source_date,
    timestamp_literal,
    utc_now,
)
from tillmere.functions.names import column, folder_of
from tillmere.operators import checks
from tillmere.operators.joins import compare_sets, null_safe_join
from tillmere.operators.latest import get_latest_per_key
from tillmere.plans.bronze import get_order_days
from tillmere.plans.days import SLOTTED_KEY, LinesByDay, count_lines_by_day, order_day
from tillmere.session import (
    logged,
    settings,
    get_settings_for_size,
    get_task_size_settings,
)
from tillmere.sources.catalog import register
from tillmere.sources.lines import (
    conform_schema,
    get_superseded_table,
    read_bronze,
    read_silver,
    silver_table,
)
from tillmere.sources.scratch import materialize, materialized
from tillmere.sources.tables import Table, collect_distinct_dates

# Columns used to rank the existing and incoming rows of a line during a merge.
MERGE_ORDER = ("row_id", "_wins_ties", *VERSION_ORDER[1:], "_is_stored")


def normalize_dates(bronze: DataFrame) -> DataFrame:
    """Convert bronze dates to ISO strings. Unparseable dates become null; no rows are dropped."""
    return _with_iso_dates(bronze, source_date)


def get_latest_versions(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the full latest row of each order line, with ``aggregates`` computed over all its rows."""
    return get_latest_per_key(lines, LINE_KEY, VERSION_ORDER, *aggregates)


def get_latest_versions_by_day(
    lines: DataFrame, parse_date: Callable[[str], Column]
) -> DataFrame:
    """Like ``get_latest_versions``, with ISO date strings from ``parse_date``, clustered by date for writing."""
    lines_by_day = LinesByDay.of(
        _with_iso_dates(lines, parse_date),
        order_day(),
        count_lines_by_day(lines, parse_date("order_date")),
    )
    latest = get_latest_per_key(lines_by_day.ordinary, SLOTTED_KEY, VERSION_ORDER).drop(
        "_slot"
    )
    return (
        latest.union(
            get_latest_versions(lines_by_day.crowded).hint("rebalance", "order_date")
        )
        if lines_by_day.crowded
        else latest
    )


def get_latest_values(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given source columns of ``get_latest_versions``.

    Columns later in the version order can't affect the result, so they are pruned.
    """
    last_index = max(
        (VERSION_ORDER.index(name) for name in columns if name not in LINE_KEY),
        default=0,
    )
    sort_columns = VERSION_ORDER[: last_index + 1]
    return get_latest_per_key(
        lines.select(*LINE_KEY, *sort_columns), LINE_KEY, sort_columns
    ).select(*columns)


def deduplicate_lines(silver: DataFrame, *aggregates: Column) -> DataFrame:
    """Remove duplicates and outdated versions from silver rows. Invalid ISO dates are set to null first.

    Without ``aggregates``, the result is clustered by date.
    """
    return (
        get_latest_versions(_with_iso_dates(silver, iso_date), *aggregates)
        if aggregates
        else get_latest_versions_by_day(silver, iso_date)
    )


def get_current_lines(silver: DataFrame) -> DataFrame:
    """Return the latest version of each line for analysis: the source columns, with both dates as ``DateType``."""
    return get_latest_versions(
        silver.select(*SOURCE_COLUMNS).withColumns(
            {name: iso_date(name) for name in DATE_COLUMNS}
        )
    )


def silver_rows(bronze: DataFrame, run_at: datetime) -> DataFrame:
    """Transform bronze rows into silver rows, clustered by date."""
    latest = get_latest_versions_by_day(with_silver_lineage(bronze), source_date)
    return latest.withColumn("execution_datetime", timestamp_literal(run_at))


def with_silver_lineage(bronze: DataFrame) -> DataFrame:
    """Set ``file_path`` to each row's input folder, preserving bronze's lineage columns under new names."""
    renamed = bronze.withColumnsRenamed(
        {"file_path": "delivery_path", "execution_datetime": "loaded_at"}
    )
    return renamed.withColumn("file_path", folder_of(F.input_file_name()))


@logged("silver load")
def load_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> None:
    """Give silver one row for each line that it or bronze holds, and register it as ``silver.sales``."""
    bronze = read_bronze(spark, bronze_path)
    table = silver_table(spark, silver_path).recover()
    dates = (
        None if table.is_new() else get_order_days(bronze) | table.partitions().keys()
    )
    merge_into_silver(with_silver_lineage(bronze), silver_path, utc_now(), dates)
    register(table, "silver", "sales")


def build_silver(bronze: DataFrame, silver_path: str) -> None:
    """Create a new silver table from the given bronze rows."""
    table = silver_table(bronze.sparkSession, silver_path).recover()
    if not table.is_new():
        raise FileExistsError(f"{silver_path} isn't empty; merge into it instead")
    table.unshuffled().replace(silver_rows(bronze, utc_now()))


@logged("silver backfill")
def backfill_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    first: date | str,
    last: date | str,
    drop_missing: bool = False,
) -> None:
    """Rebuild an inclusive range of order dates from bronze to pick up late-arriving lines and corrections.

    Fails before writing if silver has lines in the range that are missing from bronze, unless ``drop_missing`` is set.
    """
    dates = days_between(first, last)
    table = silver_table(spark, silver_path).recover()
    bronze = read_bronze(spark, bronze_path, dates)
    if not drop_missing and (
        missing_count := find_missing_keys(
            table.read(dates), normalize_dates(bronze)
        ).count()
    ):
        raise checks.CheckFailedError(
            f"the backfill would drop {missing_count} lines that bronze doesn't hold"
        )
    table.unshuffled().replace(silver_rows(bronze, utc_now()), dates)


def find_missing_keys(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct silver line keys in ``expected`` that are missing from ``actual``."""
    expected, actual = (
        df.select(*LINE_KEY).withColumn(
            "order_date", iso_date("order_date").cast("string")
        )
        for df in (expected, actual)
    )
    return compare_sets(expected, actual).where(~F.col("in_new")).select(*LINE_KEY)


@logged("silver upsert")
def upsert_silver(bronze: DataFrame, silver_path: str) -> datetime:
    """Upsert new bronze rows into silver. An existing line is replaced only by a strictly higher ``row_id``.

    Returns the run timestamp, which is the ``execution_datetime`` of all inserted and updated rows.
    """
    run_at = utc_now()
    merge_into_silver(
        with_silver_lineage(bronze), silver_path, run_at, stored_wins_ties=True
    )
    return run_at


def merge_into_silver(
    bronze: DataFrame,
    silver_path: str,
    run_at: datetime,
    dates: Collection[Day] | None = None,
    stored_wins_ties: bool = False,
) -> None:
    """Merge rows from ``with_silver_lineage`` into silver, preserving every existing line key.

    The input's date partitions, or ``dates`` if given (which must include them), end up with one row per line. A
    partition is rewritten only if an existing row must be removed; otherwise new lines are appended. The merge is
    idempotent: repeating it writes nothing, and an interrupted merge can be rerun. ``merge_action`` records whether a
    row was inserted or updated.

    Ties on ``row_id`` are broken by the other columns, so the result is independent of load order. An existing row that
    wasn't loaded from bronze wins such a tie, and with ``stored_wins_ties`` any existing row does.
    """
    table = silver_table(bronze.sparkSession, silver_path).recover()
    audit_columns = {
        "execution_datetime": timestamp_literal(run_at),
        "merge_action": F.lit("inserted"),
    }
    if table.is_new():
        table.unshuffled().append(
            get_latest_versions_by_day(bronze, source_date).withColumns(audit_columns)
        )
        return

    row_counts = count_lines_by_day(bronze, source_date("order_date"))
    raw_stored = table.read_merged(row_counts.keys() if dates is None else dates)
    row_counts += count_lines_by_day(
        raw_stored, table.layout.stored_day(), table.layout.columns
    )
    stored = conform_schema(raw_stored.withColumn("_day", table.layout.stored_day()))
    incoming = normalize_dates(bronze).withColumns(audit_columns)
    combined = incoming.withColumns(
        {"_is_stored": F.lit(False), "_day": order_day()}
    ).unionByName(
        _with_iso_dates(stored, iso_date).withColumn("_is_stored", F.lit(True)),
        allowMissingColumns=True,
    )
    # Split existing rows by partition folder, so by_key never reads a file that by_day has replaced.
    lines_by_day = LinesByDay.of(combined, F.col("_day"), row_counts)
    merge = _SilverMerge(
        table, stored.drop("_day").columns, incoming.columns, stored_wins_ties
    )
    with settings(table.spark, get_task_size_settings(table.spark)):
        merge.by_day(lines_by_day.ordinary)
        if lines_by_day.crowded:
            merge.by_key(lines_by_day.crowded)


@logged("silver repair")
def repair_silver(
    spark: SparkSession, silver_path: str, target_path: str | None = None
) -> DataFrame:
    """Remove duplicates and outdated versions left by plain appends, then validate key uniqueness.

    An in-place repair rewrites only partitions with duplicate keys. With a different ``target_path``, the whole
    repaired table is written there. Returns the repaired rows with a ``removed_rows`` count per key.
    """
    target = silver_table(spark, target_path or silver_path).recover()
    removed_rows = (F.count("*") - 1).alias("removed_rows")
    repaired = materialize(
        deduplicate_lines(read_silver(spark, silver_path), removed_rows), "repaired"
    )
    if target.is_at(silver_path):
        dates = collect_distinct_dates(
            repaired.where(F.col("removed_rows") > 0), order_day()
        )
        target.rewrite(
            repaired.where(is_in_dates(order_day(), dates)).drop("removed_rows"), dates
        )
    else:
        target.replace(repaired.drop("removed_rows"))
    checks.enforce_checks(
        checks.check_unique(target.read(), LINE_KEY, "unique_key", "silver")
    )
    return repaired


@logged("silver rollback")
def withdraw_load(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Roll back one bronze load (the latest by default) from silver and restore the versions it replaced.

    Previous versions are looked up in bronze and the superseded table. Returns one row per rolled-back line: 'restored'
    with the restored values, or 'deleted'. Only affected partitions are rewritten. The load stays in bronze, so
    rebuilding these partitions later reapplies it.
    """
    table = silver_table(spark, silver_path).recover()
    loads = read_bronze(spark, bronze_path).select("execution_datetime", "order_date")
    load_time = timestamp_literal(
        loaded_at or loads.agg(F.max("execution_datetime")).first()[0]
    )
    affected = table.read(
        get_order_days(loads.where(F.col("execution_datetime") == load_time))
    )
    withdrawn = materialize(
        affected.where(F.col("loaded_at") == load_time).select(
            *LINE_KEY, "row_id", "sales"
        ),
        "withdrawn",
    )

    dates = collect_distinct_dates(withdrawn, order_day())
    other_loads = read_bronze(spark, bronze_path, dates).where(
        F.col("execution_datetime") != load_time
    )
    superseded = _read_displaced_lines(table, dates).where(
        ~F.col("loaded_at").eqNullSafe(load_time)
    )
    superseded, bronze_versions = (
        null_safe_join(df, withdrawn, LINE_KEY, "left_semi")
        for df in (superseded, normalize_dates(with_silver_lineage(other_loads)))
    )
    previous = _select_surviving_rows(
        superseded,
        get_latest_versions(bronze_versions).withColumn(
            "execution_datetime", timestamp_literal(utc_now())
        ),
    )
    with settings(spark, get_settings_for_size(other_loads)):
        restored = materialize(
            previous.drop("_is_stored").hint("rebalance", "order_date"), "restored"
        )
    if dates:
        retained = read_silver(spark, silver_path, dates).where(
            ~F.col("loaded_at").eqNullSafe(load_time)
        )
        table.rewrite(retained.unionByName(restored, allowMissingColumns=True), dates)

    before = withdrawn.withColumnsRenamed(
        {"row_id": "withdrawn_row_id", "sales": "withdrawn_sales"}
    )
    after = restored.select(
        *LINE_KEY, F.lit("restored").alias("change_type"), "row_id", "sales"
    )
    return null_safe_join(before, after, LINE_KEY, "left").select(
        *LINE_KEY,
        F.coalesce("change_type", F.lit("deleted")).alias("change_type"),
        "withdrawn_row_id",
        "withdrawn_sales",
        F.col("row_id").alias("restored_row_id"),
        F.col("sales").alias("restored_sales"),
    )


@dataclass(frozen=True)
class _SilverMerge:
    """Merge steps. Each takes all existing and incoming rows for a set of dates, flagged by ``_is_stored``.

    ``_day`` is a row's current or target partition, so a row in the wrong partition fails the rewrite instead of being
    silently dropped.
    """

    table: Table
    stored_columns: Sequence[str]
    incoming_columns: Sequence[str]
    stored_wins_ties: bool

    def by_day(self, lines: DataFrame) -> None:
        """Merge non-skewed dates, reusing their partitioning to avoid another shuffle."""
        lines, sort_columns = self._ranked(lines)
        rank_window = Window.partitionBy(*SLOTTED_KEY).orderBy(
            *[column(name).desc() for name in sort_columns]
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        aggregates = {
            name: expr.over(full_window) for name, expr in self._totals().items()
        }
        ranked = lines.withColumns(
            {"_wins": F.row_number().over(rank_window) == 1, **aggregates}
        )
        filtered = ranked.where(
            F.col("_wins") | (F.col("_is_stored") & F.col("_top.is_incoming"))
        )
        with materialized(
            filtered.drop("_slot", "_top", "_wins_ties", "_stored_rest"), "merged"
        ) as ranked:
            self._store(
                self.table.unshuffled(),
                ranked.where("_wins"),
                ranked.where(~F.col("_wins")),
            )

    def by_key(self, lines: DataFrame) -> None:
        """Merge skewed dates across all tasks, using partial aggregation to reduce hot keys before the shuffle."""
        ranked, sort_columns = self._ranked(lines)
        aggregates = [expr.alias(name) for name, expr in self._totals().items()]
        with materialized(
            get_latest_per_key(ranked, LINE_KEY, sort_columns, *aggregates), "merged"
        ) as latest:
            updates = latest.where(
                F.col("_top.is_incoming") & _replaces_stored_row()
            ).select(*SOURCE_COLUMNS)
            matched = null_safe_join(
                lines.where("_is_stored"),
                updates.select(*LINE_KEY),
                LINE_KEY,
                "left_semi",
            )
            self._store(
                self.table,
                latest,
                null_safe_join(matched, updates, SOURCE_COLUMNS, "left_anti"),
            )

    def _ranked(self, lines: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows with tiebreaker columns added, and the columns to sort by.

        Ties within one side (existing or incoming) are broken by that side's non-source columns, in schema order.
        """
        stored_extra_columns, incoming_extra_columns = (
            [name for name in columns if name not in SOURCE_COLUMNS]
            for columns in (self.stored_columns, self.incoming_columns)
        )
        tiebreakers = {
            "_wins_ties": _wins_ties(self.stored_wins_ties),
            "_stored_rest": F.when(
                F.col("_is_stored"), F.struct(*map(column, stored_extra_columns))
            ),
        }
        return lines.withColumns(tiebreakers), [
            *MERGE_ORDER,
            "_stored_rest",
            *incoming_extra_columns,
        ]

    def _totals(self) -> dict[str, Column]:
        """Build per-line aggregates: the ``_stored_rows`` count, and in ``_top`` whether the highest ``row_id`` is incoming."""
        is_stored = F.col("_is_stored")
        wins_ties = (is_stored == self.stored_wins_ties).alias("takes_ties")
        sort_key = F.struct("row_id", wins_ties, (~is_stored).alias("is_incoming"))
        return {
            "_stored_rows": F.count(F.when(is_stored, True)),
            "_top": F.max(sort_key),
        }

    def _store(self, table: Table, latest: DataFrame, superseded: DataFrame) -> None:
        """Archive the existing rows that are about to be replaced, then write the latest versions."""
        is_incoming = ~F.col("_is_stored")
        columns = dict.fromkeys([*self.stored_columns, *self.incoming_columns])
        changes = latest.where(is_incoming | _replaces_stored_row())
        needs_rewrite = dict(
            changes.groupBy("_day").agg(F.max(_replaces_stored_row())).collect()
        )
        if rewrite_dates := {day for day in needs_rewrite if needs_rewrite[day]}:
            superseded = superseded.select(
                *map(column, columns), month_start(order_day()).alias("order_month")
            )
            get_superseded_table(table).recover().append(superseded)
            action = F.when(is_incoming & _replaces_stored_row(), "updated").otherwise(
                F.col("merge_action")
            )
            retained = latest.where(is_in_dates("_day", rewrite_dates)).withColumn(
                "merge_action", action
            )
            table.rewrite(retained.select(*map(column, columns)), rewrite_dates)
        if append_dates := needs_rewrite.keys() - rewrite_dates:
            inserts = latest.where(is_incoming & is_in_dates("_day", append_dates))
            table.append(inserts.select(*map(column, self.incoming_columns)))


def _replaces_stored_row() -> Column:
    """Return whether the row selected for a line replaces any existing row other than itself."""
    return F.col("_stored_rows") > F.col("_is_stored").cast("int")


def _wins_ties(stored_wins_ties: bool = False) -> Column:
    return F.col("_is_stored") & (F.lit(stored_wins_ties) | F.col("loaded_at").isNull())


def _select_surviving_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the highest-ranked row for each line, with an ``_is_stored`` flag."""
    combined = stored.withColumn("_is_stored", F.lit(True)).unionByName(
        incoming.withColumn("_is_stored", F.lit(False)), allowMissingColumns=True
    )
    return get_latest_per_key(
        combined.withColumn("_wins_ties", _wins_ties()), LINE_KEY, MERGE_ORDER
    ).drop("_wins_ties")


def _read_displaced_lines(silver: Table, dates: Collection[Day]) -> DataFrame:
    table = get_superseded_table(silver).recover()
    superseded = table.read_merged({day and day.replace(day=1) for day in dates})
    return (
        table.read(days=())
        .unionByName(superseded.drop("order_month"), allowMissingColumns=True)
        .drop("order_month")
    )


def _with_iso_dates(lines: DataFrame, parse_date: Callable[[str], Column]) -> DataFrame:
    return lines.withColumns(
        {name: parse_date(name).cast("string") for name in DATE_COLUMNS}
    )
