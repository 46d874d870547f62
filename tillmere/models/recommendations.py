"""Products that a customer hasn't ordered yet, but is likely to."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmere.functions.dates import Day, date_literal, iso_date
from tillmere.operators.ranking import with_preceding_weight
from tillmere.reports.products import build_order_baskets, compute_pair_affinity
from tillmere.sources.scratch import materialize

# "Who orders A also orders B" is a rule if it holds for this share of A's orders, and for this many. Weaker ones are
# mostly chance.
MIN_CONFIDENCE = 0.1
MIN_RULE_ORDERS = 3
# How much the rules count beside a product's popularity.
RULE_WEIGHT = 0.5
# Chart positions are listed in runs of this length, so that a customer who owns half the catalogue is spread out.
RUN_LENGTH = 10_000
PURCHASE_KEY = ["customer_id", "product_id"]


def select_dated_purchases(silver: DataFrame) -> DataFrame:
    """Customer, product, order and ``order_date`` of the silver rows that have a customer, a product and a date."""
    purchases = silver.select(
        *PURCHASE_KEY, "order_id", iso_date("order_date").alias("order_date")
    )
    return purchases.dropna(subset=[*PURCHASE_KEY, "order_date"])


def recommend(
    purchases: DataFrame,
    cutoff: Day,
    count: int = 10,
    min_confidence: float = MIN_CONFIDENCE,
    min_rule_orders: int = MIN_RULE_ORDERS,
    rule_weight: float = RULE_WEIGHT,
) -> DataFrame:
    """The ``count`` best new products for each customer known at the cutoff, and whether they were ``ordered_later``.

    A product's score is the share of all orders that hold it, plus ``rule_weight`` times the mean confidence of the
    association rules that lead to it from the customer's products. A rule needs ``min_confidence`` and
    ``min_rule_orders``. Unless a rule leads to it, a product can make the list only from among the ``count`` most
    popular ones that the customer doesn't own. Scoring just those and the rules' products gives the same result as
    scoring every customer against every product.
    """
    is_past = F.col("order_date") <= date_literal(cutoff)
    known = materialize(
        purchases.groupBy(PURCHASE_KEY).agg(F.bool_or(is_past).alias("owned")),
        "purchases",
    )
    owned = known.where("owned").select(PURCHASE_KEY)
    customers = materialize(
        owned.groupBy("customer_id").agg(F.count("*").alias("owned_products")),
        "customers",
    )
    contents = build_order_baskets(purchases.where(is_past))
    chart = _rank_by_popularity(contents, owned)

    popular = (
        _generate_candidate_positions(customers, count)
        .join(chart, "position")
        .select(*PURCHASE_KEY, "share")
    )
    rules = _mine_association_rules(contents, chart, min_confidence, min_rule_orders)
    related = (
        owned.join(customers, "customer_id")
        .withColumnRenamed("product_id", "source")
        .join(rules, "source")
        .select(
            *PURCHASE_KEY,
            "share",
            (rule_weight * F.col("confidence") / F.col("owned_products")).alias(
                "boost"
            ),
        )
    )
    # All customers meet at the top positions and at the best sellers' rules. Storing the joins splits these hot keys.
    candidates = materialize(
        popular.unionByName(related, allowMissingColumns=True), "candidates"
    )
    evidence = candidates.unionByName(known, allowMissingColumns=True)
    # Rounding keeps the order in which boosts are added from deciding ties.
    score = F.round(F.max("share") + F.coalesce(F.sum("boost"), F.lit(0.0)), 12)
    scored = evidence.groupBy(PURCHASE_KEY).agg(
        score.alias("score"), F.bool_or("owned").alias("owned")
    )

    new = scored.where(F.col("score").isNotNull() & ~F.col("owned").eqNullSafe(True))
    best_first = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    ranked = new.withColumn("product_rank", F.row_number().over(best_first)).where(
        F.col("product_rank") <= count
    )
    return ranked.select(
        "customer_id",
        "product_rank",
        "product_id",
        F.col("owned").isNotNull().alias("ordered_later"),
    )


def _rank_by_popularity(contents: DataFrame, owned: DataFrame) -> DataFrame:
    """Each product's ``orders``, their ``share`` of all, and its ``position`` from 0, most popular first."""
    all_orders = contents.agg(F.count_distinct("basket")).first()[0]
    # A product that was only ever bought without an order id is in no basket, but still has a place.
    sightings = contents.withColumnRenamed("item", "product_id").unionByName(
        owned, allowMissingColumns=True
    )
    products = sightings.groupBy("product_id").agg(F.count("basket").alias("orders"))
    products = products.withColumn("share", F.col("orders") / max(all_orders, 1))
    return materialize(
        with_preceding_weight(
            products, [F.desc("share"), "product_id"], F.lit(1), "position"
        ),
        "chart",
    )


def _mine_association_rules(
    contents: DataFrame, chart: DataFrame, min_confidence: float, min_orders: int
) -> DataFrame:
    """The ``confidence`` with which an order that holds a ``source`` product also holds ``product_id``.

    Each pair is counted over all orders. The prefix filter behind ``pair_affinity`` spares only those pairs of large
    orders that can't reach ``min_orders``.
    """
    both_ways = [
        F.struct(
            F.col(f"product_{one}").alias("source"),
            F.col(f"product_{other}").alias("product_id"),
            (F.col("pair_orders") / F.col(f"orders_{one}")).alias("confidence"),
        )
        for one, other in ("ab", "ba")
    ]
    rules = compute_pair_affinity(contents, min_orders).select(
        F.inline(F.array(*both_ways))
    )
    return materialize(
        rules.where(F.col("confidence") >= min_confidence).join(chart, "product_id"),
        "rules",
    )


def _generate_candidate_positions(customers: DataFrame, count: int) -> DataFrame:
    """For each customer, enough chart positions to hold ``count`` products that the customer doesn't own."""
    last = F.col("owned_products") + count - 1
    runs = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last, F.lit(RUN_LENGTH)))
    )
    positions = F.sequence("first", F.least(last, F.col("first") + RUN_LENGTH - 1))
    return runs.repartition("customer_id", "first").select(
        "customer_id", F.explode(positions).alias("position")
    )
