"""Bronze load audits (dates, late arrivals, volumes) and a quality gate that quarantines invalid deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmere.columns import (
    CRITICAL_COLUMNS,
    DATE_COLUMNS,
    LINEAGE_COLUMNS,
    SOURCE_COLUMNS,
)
from tillmere.functions.dates import (
    SOURCE_DATE_PATTERN,
    parse_date_lenient,
    source_date,
)
from tillmere.functions.names import folder_of
from tillmere.functions.numbers import total
from tillmere.session import logged, settings, get_settings_for_size
from tillmere.sources.scratch import materialize
from tillmere.sources.tables import Table

# Inclusive upper bound of each delay band, in days. Longer delays fall into 'over_180'.
DELAY_BANDS = {"future": -1, "0-7": 7, "8-30": 30, "31-180": 180}

# Each load's row count is compared with the median of its sender's most recent loads.
BASELINE_LOAD_COUNT = 8
LOW_VOLUME, HIGH_VOLUME = 0.6, 1.7


def audit_dates(bronze: DataFrame) -> DataFrame:
    """Return each distinct string in the two date columns with its ISO date, or the reason it can't be parsed."""
    raw_dates = bronze.unpivot([], list(DATE_COLUMNS), "column_name", "raw_text")
    raw_text = F.col("raw_text")
    parsed_date = source_date("raw_text")
    status = (
        F.when(raw_text.isNull(), "missing")
        .when(~raw_text.rlike(SOURCE_DATE_PATTERN), "wrong_format")
        .when(parsed_date.isNull(), "impossible")
        .otherwise("valid")
    )
    counts = raw_dates.groupBy("column_name", "raw_text").agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        "column_name",
        "raw_text",
        status.alias("status"),
        parsed_date.cast("string").alias("iso_text"),
        "row_count",
    )


def find_recoverable_dates(bronze: DataFrame) -> DataFrame:
    """Return unparseable order date strings with the date that lenient parsing would produce.

    ``form`` and ``recovered_date`` are null if that also fails. The layers parse strictly; this reports the impact.
    """
    counts = bronze.groupBy(F.col("order_date").alias("raw_text")).agg(
        F.count("*").alias("row_count")
    )
    unparseable = counts.where(
        F.col("raw_text").isNotNull() & source_date("raw_text").isNull()
    )
    return unparseable.withColumn("reading", parse_date_lenient("raw_text")).select(
        "raw_text", "reading.*", "row_count"
    )


def summarize_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Count rows and affected partitions per load and order-to-load delay band."""
    counts = bronze.groupBy("execution_datetime", "order_date").count()
    daily_counts = counts.withColumn("order_date", source_date("order_date"))
    delay = F.datediff(F.col("execution_datetime").cast("date"), "order_date")
    band = F.when(delay.isNull(), "undated")
    for label, max_days in DELAY_BANDS.items():
        band = band.when(delay <= max_days, label)
    # Each date has only one valid source representation, so counting non-null dates gives a distinct count.
    return daily_counts.groupBy(
        "execution_datetime", band.otherwise("over_180").alias("delay_band")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("order_date").alias("partition_count"),
        F.max(delay).alias("max_delay_days"),
    )


def count_resent_rows(bronze: DataFrame) -> DataFrame:
    """Count ``new_rows``, ``known_rows`` (already in bronze) and ``repeated_rows`` for each load of a delivery.

    Rows are compared on all source columns. A repeated row duplicates a new row within the same run. A load with no
    new rows is flagged ``is_resend``, even if it arrived in another folder, which folder-based ingestion can't detect.
    The window runs over one row per distinct row and load. Tasks hold full rows, so their number scales with bronze.
    """
    row_counts = bronze.groupBy(*SOURCE_COLUMNS, *LINEAGE_COLUMNS).count()
    window = Window.partitionBy(*SOURCE_COLUMNS).orderBy(
        "execution_datetime", "file_path"
    )
    is_known = F.first("execution_datetime").over(window) < F.col("execution_datetime")
    flagged = row_counts.withColumns(
        {"is_first": F.row_number().over(window) == 1, "is_known": is_known}
    )
    load_counts = flagged.groupBy(*LINEAGE_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        F.count_if("is_first").alias("new_rows"),
        total(F.when(F.col("is_known"), F.col("count"))).alias("known_rows"),
    )
    duplicate_count = F.col("row_count") - F.col("new_rows") - F.col("known_rows")
    report = load_counts.withColumns(
        {"repeated_rows": duplicate_count, "is_resend": F.col("new_rows") == 0}
    )
    with settings(bronze.sparkSession, get_settings_for_size(bronze)):
        return materialize(report, "resent")


def check_load_volumes(bronze: DataFrame) -> DataFrame:
    """Compare each load's row count with its sender's baseline and set ``status`` to 'low', 'high' or 'usual'.

    Detects truncated and duplicated deliveries even after their source files are deleted. The sender is the delivery's
    parent folder. The baseline, ``usual_rows``, is the median of up to eight previous loads (``compared_loads``). A
    sender's first load has the status 'new'. The windows run over one row per load.
    """
    loads = bronze.groupBy(*LINEAGE_COLUMNS).agg(F.count("*").alias("row_count"))
    sender = folder_of(F.rtrim("file_path", F.lit("/")))
    window = Window.partitionBy("sender").orderBy("execution_datetime", "file_path")
    previous_counts = F.sort_array(
        F.collect_list("row_count").over(window.rowsBetween(-BASELINE_LOAD_COUNT, -1))
    )
    with_history = loads.withColumn("sender", sender).withColumn(
        "earlier", previous_counts
    )
    history_size = F.size("earlier")
    median_low, median_high = (
        F.get("earlier", F.shiftright(n, 1)) for n in (history_size - 1, history_size)
    )
    row_count = F.col("row_count")
    baseline = (median_low + median_high) / 2
    status = (
        F.when(baseline.isNull(), "new")
        .when(row_count < LOW_VOLUME * baseline, "low")
        .when(row_count > HIGH_VOLUME * baseline, "high")
        .otherwise("usual")
    )
    result_columns = (
        history_size.alias("compared_loads"),
        baseline.alias("usual_rows"),
        status.alias("status"),
    )
    return with_history.select("sender", *LINEAGE_COLUMNS, row_count, *result_columns)


def count_delivery_errors(bronze: DataFrame) -> DataFrame:
    """Count critical-column nulls and unparseable order dates per delivery load. ``passed`` means there are none."""
    error_conditions = {
        f"null_{name}": F.col(name).isNull() for name in CRITICAL_COLUMNS
    }
    error_conditions["bad_order_date"] = (
        F.col("order_date").isNotNull() & source_date("order_date").isNull()
    )
    counts = bronze.groupBy(*LINEAGE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ],
    )
    return counts.withColumn("passed", F.greatest(*error_conditions) == 0)


@logged("delivery gate")
def gate_deliveries(
    bronze: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the accepted table with valid deliveries and the quarantine table with the rest.

    Returns the validation results.
    """
    results = materialize(count_delivery_errors(bronze), "verdicts")
    passed = results.where("passed").select(*LINEAGE_COLUMNS)
    for path, join_type in (
        (accepted_path, "left_semi"),
        (quarantine_path, "left_anti"),
    ):
        df = bronze.join(passed, list(LINEAGE_COLUMNS), join_type).to(bronze.schema)
        Table(bronze.sparkSession, path, bronze.schema).recover().replace(df)
    return results
