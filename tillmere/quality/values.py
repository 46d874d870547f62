"""Audits for well-formed but likely incorrect values: spelling variants and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.columns import LINE_KEY
from tillmere.operators.joins import with_group_totals
from tillmere.sources.scratch import materialize

# Matches one or more spaces, tabs or non-breaking spaces.
WHITESPACE_PATTERN = r"[ \t\u00a0]+"

OUTLIER_DEVIATIONS = 4.0


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent value in the same column only in case or whitespace.

    The layers compare strings exactly, so each variant is treated as a separate customer, shipment or order line. The
    result maps ``spelling`` to the canonical ``usual_spelling``. Frequency ties go to the spelling that sorts first.
    """
    values = df.unpivot([], list(columns), "column_name", "spelling").dropna()
    normalized = F.lower(F.trim(F.regexp_replace("spelling", WHITESPACE_PATTERN, " ")))
    counts = values.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    spellings = materialize(counts.withColumn("folded", normalized), "spellings")
    most_common = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    canonical = spellings.groupBy("column_name", "folded").agg(
        most_common.alias("usual_spelling"), F.count("*").alias("n")
    )
    variants = spellings.join(
        canonical.where(F.col("n") > 1), ["column_name", "folded"]
    )
    return variants.where(F.col("spelling") != F.col("usual_spelling")).select(
        "column_name", "spelling", "usual_spelling", "row_count"
    )


def find_sales_outliers(
    lines: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find order lines whose sales amount is an outlier for their product, e.g. due to a misplaced decimal point.

    Amounts vary multiplicatively, so they are compared on a log scale: ``usual_sales`` is the product's geometric
    mean and ``deviation`` is the z-score of the log amount. All products are scored, but zero and negative amounts
    (gifts and refunds) are excluded because their logarithm is undefined.
    """
    is_eligible = (
        F.col("product_id").isNotNull()
        & (F.col("sales") > 0)
        & (F.col("sales") < float("inf"))
    )
    amounts = materialize(
        lines.where(is_eligible).select(*LINE_KEY, "sales"), "amounts"
    )
    amounts_with_stats = with_group_totals(
        amounts,
        ["product_id"],
        F.avg(F.ln("sales")).alias("centre"),
        # If all amounts are equal, a nonzero standard deviation would only be floating-point error.
        F.when(F.min("sales") < F.max("sales"), F.stddev_pop(F.ln("sales"))).alias(
            "spread"
        ),
    )
    z_score = F.try_divide(F.ln("sales") - F.col("centre"), "spread")
    return amounts_with_stats.where(F.abs(z_score) >= z_threshold).select(
        *LINE_KEY,
        "sales",
        F.exp("centre").alias("usual_sales"),
        z_score.alias("deviation")
    )
