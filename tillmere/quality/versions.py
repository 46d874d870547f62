"""Audits of order line versions that deduplication would otherwise hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.columns import DATE_COLUMNS, LINE_KEY, SOURCE_COLUMNS, VERSION_ORDER
from tillmere.functions.dates import source_date
from tillmere.functions.numbers import total
from tillmere.operators.joins import filter_groups, with_group_totals
from tillmere.operators.latest import get_latest_per_key
from tillmere.operators.ranking import with_previous
from tillmere.sources.scratch import materialize

TRACKED_COLUMNS = ("ship_date", "ship_mode", "customer_id", "city", "sales")
VERSION_KEY = (*LINE_KEY, "row_id")


def find_duplicate_keys(silver: DataFrame) -> DataFrame:
    """Find duplicate line keys and classify their cause.

    ``cause`` is 'conflict' if rows with the same version differ, 'correction' if there are multiple versions, and
    'repeat' otherwise.
    """
    duplicates = filter_groups(silver, LINE_KEY, F.count("*") > 1)
    key_stats = duplicates.groupBy(*LINE_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct("row_id")).alias("version_count"),
        F.count_distinct("execution_datetime").alias("run_count"),
        F.count_distinct(F.struct(*VERSION_ORDER)).alias("variant_count"),
    )
    cause = (
        F.when(F.col("variant_count") > F.col("version_count"), "conflict")
        .when(F.col("version_count") > 1, "correction")
        .otherwise("repeat")
    )
    return key_stats.withColumn("cause", cause).drop("variant_count")


def find_revisions(bronze: DataFrame) -> DataFrame:
    """Return one row per order line revision, listing the tracked columns that changed from the previous version."""
    # Each date has only one valid string representation, so revised lines can be found before parsing dates.
    revised_lines = filter_groups(
        bronze.select(*SOURCE_COLUMNS), LINE_KEY, F.min("row_id") < F.max("row_id")
    )
    versions = get_latest_per_key(
        _with_parsed_dates(revised_lines), VERSION_KEY, []
    ).dropna(subset=VERSION_KEY)
    tracked_values = versions.select(*VERSION_KEY, *TRACKED_COLUMNS)
    version_history = with_previous(
        tracked_values, LINE_KEY, "row_id", ["row_id", *TRACKED_COLUMNS]
    )
    previous = F.col("previous")
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(previous[name]), name)
        for name in TRACKED_COLUMNS
    ]
    return version_history.where(previous.isNotNull()).select(
        *VERSION_KEY,
        previous["row_id"].alias("previous_row_id"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        previous["sales"].alias("previous_sales"),
        "sales",
        F.col("is_last").alias("is_current"),
    )


def find_null_key_collisions(bronze: DataFrame) -> DataFrame:
    """Find distinct rows that silver deduplication drops because a higher-ranked row shares their incomplete key.

    Key comparison is null-safe, so lines with the same date and product and a null order ID are treated as versions
    of one line. If ``is_other_customer`` is true, the dropped row is likely a separate sale, not a superseded version.
    """
    has_null_key = (
        F.col("order_id").isNull()
        | F.col("product_id").isNull()
        | F.col("order_date").isNull()
    )
    null_key_rows = materialize(
        _with_parsed_dates(bronze).where(has_null_key).distinct(), "incomplete"
    )
    version = F.struct(*VERSION_ORDER)
    latest_version = F.col("kept")
    rows_with_latest = with_group_totals(
        null_key_rows, LINE_KEY, F.max(version).alias("kept")
    )
    return rows_with_latest.where(version < latest_version).select(
        *VERSION_KEY,
        "customer_id",
        "sales",
        latest_version["row_id"].alias("kept_row_id"),
        (~latest_version["customer_id"].eqNullSafe(F.col("customer_id"))).alias(
            "is_other_customer"
        ),
    )


def find_redated_lines(lines: DataFrame) -> DataFrame:
    """Find order-product pairs with multiple order dates in the current ``lines``, counting null as a distinct date.

    The order date is part of the line key, so correcting it inserts a new line instead of updating the existing one.
    ``surplus_sales`` is the double-counted amount: the sales of all but the latest version.
    """
    order_product_key = ["order_id", "product_id"]
    lines_with_ids = materialize(
        lines.dropna(subset=order_product_key).select(*VERSION_KEY, "sales"), "lines"
    )
    duplicates = materialize(
        filter_groups(lines_with_ids, order_product_key, F.count("*") > 1), "repeated"
    )
    latest_version_date = F.max(F.struct("row_id", "order_date"))["order_date"].alias(
        "newest_order_date"
    )
    is_superseded = ~F.col("order_date").eqNullSafe(F.col("newest_order_date"))
    return (
        with_group_totals(duplicates, order_product_key, latest_version_date)
        .groupBy(*order_product_key, "newest_order_date")
        .agg(
            F.count("*").alias("date_count"),
            total(F.when(is_superseded, F.col("sales"))).alias("surplus_sales"),
        )
    )


def _with_parsed_dates(bronze: DataFrame) -> DataFrame:
    return bronze.select(*SOURCE_COLUMNS).withColumns(
        {name: source_date(name) for name in DATE_COLUMNS}
    )
