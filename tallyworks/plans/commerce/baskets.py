"""Market basket analysis. Includes all orders, regardless of size or status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.components import connected_components
from tallyworks.operators.pairs import Baskets
from tallyworks.operators.quality import count_by_keys
from tallyworks.plans.commerce.shop import Shop
from tallyworks.sources.scratch import materialize


def products_bought_together(shop: Shop) -> DataFrame:
    """Count co-purchases for pairs of products in the product table, most frequent first.

    Counts pairs of order lines: an order with lines A, A and B adds 2 to the pair (A, B).
    """
    pairs = (
        _orders_as_baskets(shop.lines, shop.orders)
        .pairs()
        .groupBy(F.col("left").alias("product_a"), F.col("right").alias("product_b"))
        .agg(F.sum("copies").alias("times_bought_together"))
    )
    product_names = shop.products.select("product_id", "product_name")
    for side in ("product_a", "product_b"):
        pairs = pairs.join(product_names.toDF(side, f"{side}_name"), side)
    return pairs.select(
        "product_a",
        "product_a_name",
        "product_b",
        "product_b_name",
        "times_bought_together",
    ).orderBy(F.desc("times_bought_together"), "product_a", "product_b")


def product_bundles(shop: Shop, min_orders: int = 5) -> DataFrame:
    """Return itemsets of two or three products found in at least `min_orders` orders, with lift.

    Lift is the itemset's support divided by its expected support under independence. Every pair in
    a frequent triple is also frequent, so candidates are generated only from the frequent pairs
    that a triple's least frequent product forms within an order. This limits the number of
    candidates from best sellers and bulk orders.
    """
    matched_lines = shop.lines.join(shop.products, "product_id", "left_semi")
    baskets = _orders_as_baskets(matched_lines, shop.orders).stored_as_sets()
    frequent = baskets.frequent_pairs(min_orders)
    pairs = materialize(_with_order_counts(frequent.counts, baskets), "frequent-pairs")

    anchored_pairs = frequent.rows.join(pairs, ["left", "right"]).select(
        F.struct("basket", "rarer").alias("anchor"), "commoner"
    )
    candidates = Baskets.of(materialize(anchored_pairs, "partners")).pairs()
    triples = count_by_keys(candidates, "basket.rarer", "left", "right")

    is_frequent = F.col("n_rows") >= min_orders
    itemsets = pairs.select(
        F.array("rarer", "commoner").alias("members"), "n_rows"
    ).union(
        triples.select(F.array("rarer", "left", "right"), "n_rows").filter(is_frequent)
    )
    ids = F.sort_array("members.product_id")
    return itemsets.withColumn(
        "all_orders", baskets.ids().agg(F.count("*")).scalar()
    ).select(
        *[
            F.get(ids, index).alias(f"product_{letter}")
            for index, letter in enumerate("abc")
        ],
        F.col("n_rows").alias("order_count"),
        _compute_lift(
            F.col("n_rows"), F.col("members.orders"), F.col("all_orders")
        ).alias("lift"),
    )


def copurchase_groups(
    shop: Shop, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products share an edge if at least `min_orders` orders contain both, and those make up at
    least `min_percent` percent of each product's orders. A group's id is its smallest product id.
    """
    edges = frequent_pairs(
        _orders_as_baskets(shop.lines, shop.orders), min_orders
    ).filter(F.col("n_rows") * 100 >= F.col("commoner.orders") * min_percent)
    for side in ("left", "right"):
        edges = edges.join(
            shop.products, F.col(side) == F.col("product_id"), "left_semi"
        )
    components = connected_components(edges.select("left", "right"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_groups = components.join(materialize(groups, "groups"), "component")
    return shop.products.join(
        node_groups, F.col("product_id") == F.col("node"), "left"
    ).select(
        "product_id",
        F.coalesce("group_id", "product_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def frequent_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return the product pairs (`left`, `right`) that occur in at least `min_orders` orders.

    `n_rows` is the pair's order count. `rarer` and `commoner` hold the less and more frequent of
    the two products, as structs of `orders` and `product_id`.
    """
    baskets = baskets.stored_as_sets()
    return _with_order_counts(baskets.frequent_pairs(min_orders).counts, baskets)


def _with_order_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    product_counts = materialize(
        count_by_keys(baskets.members(), "member"), "products"
    ).select(
        "member",
        F.struct(F.col("n_rows").alias("orders"), F.col("member").alias("product_id")),
    )
    return (
        pairs.join(product_counts.toDF("left", "a"), "left")
        .join(product_counts.toDF("right", "b"), "right")
        .withColumns({"rarer": F.least("a", "b"), "commoner": F.greatest("a", "b")})
        .drop("a", "b")
    )


def _orders_as_baskets(lines: DataFrame, orders: DataFrame) -> Baskets:
    basket_items = lines.select("order_id", "product_id").filter(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return Baskets.of(basket_items).among(orders.select("order_id"))


def _compute_lift(
    itemset_count: Column, item_counts: Column, total_orders: Column
) -> Column:
    return F.aggregate(
        item_counts,
        itemset_count / total_orders,
        lambda acc, count: acc / (count / total_orders),
    )
