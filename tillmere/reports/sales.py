"""Sales and order metrics aggregated by order, day, month and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.columns import (
    DATE_COLUMNS,
    LINE_KEY,
    SOURCE_COLUMNS,
    VERSION_ORDER,
    WINDOW_DAYS,
)
from tillmere.functions.dates import month_number, month_start, source_date
from tillmere.functions.numbers import total
from tillmere.operators.latest import get_latest_per_key
from tillmere.operators.rollups import rollup_with_distinct

ROLLUP_LEVELS = ("segment", "country", "city")
# Amounts have three decimal places, so a smaller total is zero or negative apart from floating-point noise.
MIN_DIVISOR = 0.0005


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, with its dates, sales total, and line, shipment and customer counts."""
    return (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.count("*").alias("line_count"),
            F.count_distinct(F.struct("ship_date", "ship_mode", "city")).alias(
                "shipment_count"
            ),
            F.count_distinct("customer_id").alias("customer_count"),
            total("sales").alias("sales_total"),
        )
    )


def compute_rolling_sales(lines: DataFrame) -> DataFrame:
    """Compute daily order counts and sales per country, with sales over the trailing 30, 180 and 365 calendar days."""
    daily_totals = (
        lines.dropna(subset="order_date")
        .groupBy("country", "order_date")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            total("sales").alias("sales_total"),
        )
    )
    window = Window.partitionBy("country").orderBy(F.unix_date("order_date"))
    return daily_totals.withColumns(
        {
            f"sales_{days}_days": F.sum("sales_total").over(
                window.rangeBetween(-days, 0)
            )
            for days in WINDOW_DAYS
        }
    )


def compute_sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line counts, exact distinct orders and customers, and sales by segment, country and city.

    ``grain`` is the row's finest grouping level, or 'all'; it distinguishes subtotals from nulls in the data.
    """
    totals = rollup_with_distinct(
        lines,
        ROLLUP_LEVELS,
        distinct={"order_count": "order_id", "customer_count": "customer_id"},
        sums={"line_count": F.lit(1), "sales_total": F.col("sales")},
    )
    grain = F.get(F.lit(["all", *ROLLUP_LEVELS]), F.col("depth")).alias("grain")
    return totals.select(
        grain,
        *ROLLUP_LEVELS,
        "line_count",
        "order_count",
        "customer_count",
        "sales_total",
    )


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per category, with month-over-month and year-over-year ratios."""
    window = Window.partitionBy("category").orderBy(month_number("order_month"))

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_sales = F.first("sales_total").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return F.when(prior_sales >= MIN_DIVISOR, F.col("sales_total") / prior_sales)

    grouped = lines.dropna(subset="order_date").groupBy(
        "category", month_start("order_date").alias("order_month")
    )
    return grouped.agg(total("sales").alias("sales_total")).withColumns(
        {"month_ratio": compute_growth_ratio(1), "year_ratio": compute_growth_ratio(12)}
    )


def compute_restatements(bronze: DataFrame) -> DataFrame:
    """Compute the change in sales per order month and load, split into new lines and corrections.

    ``sales_to_date`` is the total that a report would have shown after the load. As in the silver merge, a correction
    needs a strictly higher ``row_id``. Window functions run on one row per line and load, then per month and load.
    """
    load_col = "execution_datetime"
    lines = bronze.select(*SOURCE_COLUMNS, load_col).withColumns(
        {name: source_date(name) for name in DATE_COLUMNS}
    )
    deduped = get_latest_per_key(
        lines.dropna(subset="order_date"), [*LINE_KEY, load_col], VERSION_ORDER
    )

    line_window = Window.partitionBy(*LINE_KEY).orderBy(load_col)
    # Wrap row_id in a struct so that null compares as the lowest value.
    version = F.struct("row_id")
    prev_version = F.col("known")
    amount = F.coalesce("sales", F.lit(0.0))
    history = deduped.withColumn(
        "known",
        F.max(version).over(line_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    upserts = history.where(
        prev_version.isNull() | (version > prev_version)
    ).withColumn("replaced", F.lag(amount).over(line_window))

    changes = upserts.groupBy(
        month_start("order_date").alias("order_month"), load_col
    ).agg(
        F.count_if(prev_version.isNull()).alias("new_lines"),
        F.count("known").alias("corrected_lines"),
        total(F.when(prev_version.isNull(), amount)).alias("new_sales"),
        total(amount - F.col("replaced")).alias("corrected_sales"),
    )
    month_window = Window.partitionBy("order_month").orderBy(load_col)
    return changes.withColumn(
        "sales_to_date",
        F.sum(F.col("new_sales") + F.col("corrected_sales")).over(month_window),
    )
