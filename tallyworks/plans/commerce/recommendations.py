"""Product recommendations from association rules ("orders containing A often contain B")."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import local_time
from tallyworks.operators.cleaning import top_n_per_key
from tallyworks.operators.ordered import with_row_number
from tallyworks.operators.pairs import Baskets
from tallyworks.operators.quality import count_by_keys
from tallyworks.plans.commerce.baskets import frequent_pairs
from tallyworks.plans.commerce.shop import Shop
from tallyworks.sources.scratch import materialize, release

# Scores are fixed-point integers (millionths), so their sums do not depend on row order.
_SCORE_SCALE = 1_000_000

# Smooth rule confidence by adding this many pseudo-orders that contain only the antecedent.
_PRIOR_ORDERS = 10

# Without a base score, weak rules outrank popular products, which hurts results in a small catalog.
_POPULARITY_WEIGHT = 2

# Generate each customer's popular candidates in chunks of this size to spread them across tasks.
_RANKS_PER_ROW = 1024


def product_recommendations(
    shop: Shop,
    as_of: date,
    top_n: int = 5,
    min_orders: int = 3,
    min_confidence_pct: int = 2,
) -> DataFrame:
    """Rank the `top_n` products for each customer, excluding those they bought before `as_of`.

    A rule A -> B requires both products to appear in at least `min_orders` orders and in at least
    `min_confidence_pct` percent of the orders containing A. A product's score is the summed
    confidence of all rules from the customer's purchases to that product, plus a base score for
    the share of all customers who bought it. The ranking is exact over the full catalog, since a
    product with no matching rule can only qualify through popularity.
    """
    purchases = materialize(_get_purchases(shop, as_of), "purchases")
    interactions = materialize(
        purchases.select("customer_id", "product_id").distinct(), "owned"
    )
    popularity = materialize(
        _rank_by_popularity(interactions, shop.products), "popularity"
    )
    rules = materialize(
        _mine_association_rules(purchases, min_orders, min_confidence_pct).join(
            popularity, "product_id"
        ),
        "rules",
    )
    release(purchases)

    rule_matches = (
        interactions.toDF("customer_id", "bought").join(rules, "bought").drop("bought")
    )
    customers = materialize(count_by_keys(interactions, "customer_id"), "customers")
    popular_candidates = _get_popular_candidates(customers, popularity, top_n)
    candidates = rule_matches.unionByName(popular_candidates, allowMissingColumns=True)
    # Union in past purchases with a null popularity, which marks those products for exclusion.
    scored = (
        _repartition_by_customer(
            candidates.unionByName(interactions, allowMissingColumns=True), customers
        )
        .groupBy("customer_id", "piece", "product_id")
        .agg(
            (F.coalesce(F.sum("score"), F.lit(0)) + F.min("base_score")).alias("score"),
            F.min("popularity").alias("popularity"),
            F.bool_and(F.col("popularity").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    sort_keys = [F.desc("score"), "popularity"]
    return top_n_per_key(
        scored, ["customer_id"], sort_keys, top_n, "recommendation_rank"
    ).select("customer_id", "recommendation_rank", "product_id")


def _get_purchases(shop: Shop, as_of: date) -> DataFrame:
    """Get known customers' purchases of catalog products before `as_of`, ignoring return lines."""
    orders = shop.customer_orders.filter(F.col("order_date") < local_time(as_of))
    return (
        shop.lines.filter(F.col("quantity") > 0)
        .join(shop.products, "product_id", "left_semi")
        .join(orders, "order_id")
        .select("order_id", "customer_id", "product_id")
    )


def _rank_by_popularity(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return every catalog product with its 1-based rank by buyer count and its `base_score`."""
    buyer_counts = count_by_keys(interactions, "product_id")
    catalog = (
        products.select("product_id").join(buyer_counts, "product_id", "left").fillna(0)
    )
    customer_count = interactions.agg(F.count_distinct("customer_id")).scalar()
    base_score = F.try_divide(
        F.col("n_rows") * (_POPULARITY_WEIGHT * _SCORE_SCALE), customer_count
    )
    return with_row_number(
        catalog, [F.desc("n_rows"), "product_id"], "popularity"
    ).select("product_id", "popularity", F.floor(base_score).alias("base_score"))


def _mine_association_rules(
    purchases: DataFrame, min_orders: int, min_confidence_pct: int
) -> DataFrame:
    """Return rules from `bought` (antecedent) to `product_id` (consequent), with their `score`."""
    directed_pairs = F.array(
        F.struct(F.col("rarer").alias("source"), F.col("commoner").alias("target")),
        F.struct(F.col("commoner").alias("source"), F.col("rarer").alias("target")),
    )
    pair_count = F.col("n_rows")
    antecedent_count = F.col("source.orders")
    return (
        frequent_pairs(
            Baskets.of(purchases.select("order_id", "product_id")), min_orders
        )
        .select("n_rows", F.inline(directed_pairs))
        .filter(pair_count * 100 >= antecedent_count * min_confidence_pct)
        .select(
            F.col("source.product_id").alias("bought"),
            "target.product_id",
            F.floor(
                pair_count * _SCORE_SCALE / (antecedent_count + _PRIOR_ORDERS)
            ).alias("score"),
        )
    )


def _repartition_by_customer(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """Repartition candidates by customer so that each task emits only its top N per customer.

    To limit skew, customers with many purchased products are salted by product hash, with one
    bucket (`piece`) per `_RANKS_PER_ROW` products.
    """
    skewed_keys = materialize(
        customers.filter(F.col("n_rows") > _RANKS_PER_ROW), "large-customers"
    )
    salt = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("n_rows") / _RANKS_PER_ROW))
    return (
        candidates.join(skewed_keys, "customer_id", "left")
        .select(*candidates.columns, salt.alias("piece"))
        .repartition("customer_id", "piece")
    )


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return the k + `top_n` most popular products for each customer who bought k products.

    This leaves at least `top_n` candidates once purchases are excluded. Every customer needs the
    top ranks, so the first `_RANKS_PER_ROW` rows are broadcast. Only the few customers who need
    more go through a shuffle join, which is evenly distributed because rank is the join key.
    """
    max_rank = F.col("n_rows") + top_n
    rank_range = F.sequence(
        "start", F.least(F.col("start") + (_RANKS_PER_ROW - 1), max_rank)
    )

    def build_candidates(chunks: DataFrame, ranked_products: DataFrame) -> DataFrame:
        customer_ranks = chunks.select(
            "customer_id", F.explode(rank_range).alias("popularity")
        )
        return customer_ranks.join(ranked_products, "popularity")

    starts = F.sequence(F.lit(_RANKS_PER_ROW + 1), max_rank, F.lit(_RANKS_PER_ROW))
    tail_chunks = customers.filter(max_rank > _RANKS_PER_ROW).withColumn(
        "start", F.explode(starts)
    )
    top_products = F.broadcast(popularity.filter(F.col("popularity") <= _RANKS_PER_ROW))
    return build_candidates(
        customers.withColumn("start", F.lit(1)), top_products
    ).union(
        build_candidates(tail_chunks.repartition("customer_id", "start"), popularity)
    )
