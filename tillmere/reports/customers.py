"""Customer reports: trailing sales, attribute history, identity resolution and RFM scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.dates import Day, date_literal, iso_date, within_days
from tillmere.functions.numbers import total
from tillmere.operators.components import component_roots
from tillmere.operators.joins import null_safe_join
from tillmere.operators.latest import get_latest_per_key
from tillmere.operators.ranking import with_preceding_weight
from tillmere.sources.scratch import materialize

SALES_WINDOWS = {
    "sales_last_30_days": 30,
    "sales_last_6_months": 180,
    "sales_last_12_months": 365,
}
TRACKED_ATTRIBUTES = ("customer_name", "segment", "country")
MAX_RFM_SCORE = 5
AMOUNT_TYPE = "decimal(38,4)"
# Amounts of this magnitude or more are treated as invalid. So is NaN, which Spark orders above all numbers.
AMOUNT_LIMIT = 1e15


def compute_sales_windows(lines: DataFrame, as_of: Day) -> DataFrame:
    """Sum each customer's sales, net of refunds, over the 30, 180 and 365 days before ``as_of`` and overall."""
    in_window = {
        name: within_days("order_date", days, date_literal(as_of))
        for name, days in SALES_WINDOWS.items()
    }
    window_sums = [
        total(F.when(condition, F.col("sales"))).alias(name)
        for name, condition in in_window.items()
    ]
    return lines.groupBy("customer_id").agg(
        *window_sums, total("sales").alias("total_sales")
    )


def build_customer_history(silver: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) that tracks each customer's name, segment and country.

    ``valid_to`` is exclusive, and null for the current version. The input is first deduplicated to the latest row per
    customer and day, which limits the rows that the window functions process.
    """
    lines = silver.select(
        "customer_id",
        iso_date("order_date").alias("valid_from"),
        "row_id",
        *TRACKED_ATTRIBUTES,
    )
    dedup_key = ["customer_id", "valid_from"]
    daily = get_latest_per_key(lines.dropna(subset=dedup_key), dedup_key, ["row_id"])
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    attributes = F.struct(*TRACKED_ATTRIBUTES)
    versions = daily.withColumn(
        "is_change", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    ).where("is_change")
    return versions.select(
        "customer_id",
        F.row_number().over(window).alias("version_no"),
        *TRACKED_ATTRIBUTES,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def resolve_identities(silver: DataFrame) -> DataFrame:
    """Group customer ids that belong to the same person, using the minimum id as ``group_id``.

    Groups are the connected components of ids that share an order, or a name and postal code. Each id is linked only
    to the minimum id with the same match key, so the number of edges per key is linear in the number of ids.
    """
    # A match key is either (order id, null) or (customer name, non-null postal code).
    match_keys = F.array(
        F.struct(
            F.col("order_id").alias("clue"),
            F.lit(None).cast("string").alias("postal_code"),
        ),
        F.struct(
            F.when(F.col("postal_code").isNotNull(), F.col("customer_name")).alias(
                "clue"
            ),
            "postal_code",
        ),
    )
    valid_lines = silver.dropna(subset="customer_id")
    customer_keys = (
        valid_lines.select("customer_id", F.inline(match_keys))
        .dropna(subset="clue")
        .distinct()
    )
    key_stats = customer_keys.groupBy("clue", "postal_code").agg(
        F.min("customer_id").alias("least_id"), F.count("*").alias("ids")
    )
    edges = null_safe_join(
        customer_keys, key_stats.where(F.col("ids") > 1), ["clue", "postal_code"]
    )
    roots = component_roots(edges.select("customer_id", "least_id")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = materialize(
        roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size")), "sizes"
    )
    members = roots.join(group_sizes, "group_id").unionByName(
        group_sizes.withColumn("customer_id", F.col("group_id"))
    )
    return (
        valid_lines.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each customer.

    Each score is a quintile based on the number of customers ranked strictly lower, so ties get the same score.
    Amounts are summed as decimals so that ties compare exactly.
    """
    amount = F.when(F.abs("sales") < AMOUNT_LIMIT, F.col("sales").cast("decimal(28,4)"))
    valid_lines = lines.dropna(subset=["customer_id", "order_date"])
    per_customer = valid_lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("order_count"),
        total(amount).cast(AMOUNT_TYPE).alias("sales_total"),
    )
    customers = materialize(per_customer, "customers")
    customer_count, max_order_date = customers.agg(
        F.count("*"), F.max("last_order")
    ).first()
    measures = {
        "recency_score": F.unix_date("last_order"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("sales_total"),
    }
    return customers.select(
        "customer_id",
        F.datediff(date_literal(max_order_date), "last_order").alias("recency_days"),
        "order_count",
        "sales_total",
        *_build_score_columns(customers, customer_count, measures),
    )


def _build_score_columns(
    customers: DataFrame, customer_count: int, measures: dict[str, Column]
) -> list[Column]:
    """Build a score expression for each measure, using the exact minimum value of each quintile as its threshold."""
    values = F.posexplode(
        F.array(*[measure.cast(AMOUNT_TYPE) for measure in measures.values()])
    )
    histogram = (
        customers.select(values.alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_preceding_weight(
        histogram, ["measure", "value"], F.col("count"), "before"
    )
    count_below = F.col("before") - F.col("measure").cast("bigint") * customer_count
    score = (
        1
        + F.call_function(
            "div", MAX_RFM_SCORE * count_below, F.lit(max(customer_count, 1))
        )
    ).cast("int")
    thresholds = (
        ranked.groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score(index: int, measure: Column) -> Column:
        candidate_scores = [
            F.when(measure >= F.lit(row.least), row.score)
            for row in thresholds
            if row.measure == index
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return [
        build_score(index, measure).alias(name)
        for index, (name, measure) in enumerate(measures.items())
    ]
