"""Customer value and behaviour analyses for loyalty and win-back campaigns.

A customer is "known" if an order references them, and "listed" if they are also in the customer
table. Orders assigned to `UNKNOWN` are unattributed. However, in results for listed customers, a
customer whose actual id is `UNKNOWN` keeps the raw orders that reference it. Cancelled orders are
included unless stated otherwise.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arithmetic import money, percentage
from tallyworks.functions.times import month_label, month_number, month_start
from tallyworks.operators.ordered import with_cumulative_sum, with_ntile
from tallyworks.plans.commerce.gaps import customer_gap_summary
from tallyworks.plans.commerce.quality import email_error_reason
from tallyworks.plans.commerce.shop import (
    Shop,
    customer_totals,
    has_known_customer,
    is_not_cancelled,
    sum_revenue,
)
from tallyworks.sources.scratch import materialize

# Customer value tiers, from the highest revenue quartile to the lowest.
TIERS = ("Platinum", "Gold", "Silver", "Bronze")


def lifetime_revenue(shop: Shop) -> DataFrame:
    """Return the unrounded `revenue` of each known customer whose orders have items."""
    return shop.known_revenue


def top_customers(shop: Shop, count: int = 10) -> DataFrame:
    """Return the top listed customers by revenue, breaking ties by ascending id."""
    return (
        shop.named_revenue.join(shop.customers, "customer_id")
        .select(
            "customer_id", "customer_name", money("revenue").alias("total_order_value")
        )
        .orderBy(F.desc("total_order_value"), "customer_id")
        .limit(count)
    )


def customers_never_delivered(shop: Shop) -> DataFrame:
    """Return the listed customers who have ordered but never had an order delivered."""
    counts = (
        shop.orders.filter(has_known_customer())
        .groupBy("customer_id")
        .agg(*_order_counts())
    )
    never_delivered = counts.filter(F.col("deliveries") == 0)
    return shop.customers.join(never_delivered, "customer_id", "left_semi").select(
        "customer_id", "customer_name"
    )


def monthly_spend_segments(
    shop: Shop, high_above: int = 10000, medium_from: int = 5000
) -> DataFrame:
    """Count high, medium and low spenders per month, most recent month first.

    Segments use unrounded spend. A month with net returns or only unpriced items counts as low.
    """
    spend = F.sum("revenue")
    segment = F.when(spend > high_above, "High").when(spend >= medium_from, "Medium")
    return (
        shop.dated_sales.filter(has_known_customer())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(segment.otherwise("Low").alias("customer_segment"))
        .groupBy("month", "customer_segment")
        .agg(F.count("*").alias("customer_count"))
        .select(
            month_label("month").alias("month_str"),
            "customer_segment",
            "customer_count",
        )
        .orderBy(F.desc("month_str"), "customer_segment")
    )


def customer_value_quartiles(shop: Shop) -> DataFrame:
    """Assign known customers to quartiles by lifetime revenue.

    Quartile sizes differ by at most one, so customers with equal revenue can fall on either side
    of a boundary. In that case the smaller id gets the higher tier.
    """
    return _assign_revenue_quartiles(lifetime_revenue(shop))


def approx_customer_value_cutoffs(shop: Shop, accuracy: int = 10000) -> DataFrame:
    """Estimate the minimum lifetime revenue of each tier except the lowest, without sorting.

    The relative rank error of each cutoff is at most 1 / `accuracy`.
    """
    quantiles = [1 - tier / len(TIERS) for tier in range(1, len(TIERS))]
    summary = lifetime_revenue(shop).agg(
        F.count("revenue").alias("customer_count"),
        F.percentile_approx(F.col("revenue").cast("double"), quantiles, accuracy).alias(
            "cutoffs"
        ),
    )
    return summary.select(
        "*", F.posexplode(F.lit(quantiles)).alias("tier", "fraction")
    ).select(
        F.get(F.lit(list(TIERS)), "tier").alias("quartile_label"),
        "fraction",
        "customer_count",
        F.get("cutoffs", "tier").alias("cutoff"),
    )


def revenue_concentration(shop: Shop) -> DataFrame:
    """Compute the Pareto curve, which shows how much the shop depends on its largest customers.

    Revenue is accumulated in descending order, and tied customers share a cumulative value.
    Customers with negative net revenue come last, so the curve can exceed 100% before it ends.
    """
    curve = with_cumulative_sum(
        lifetime_revenue(shop), "revenue", "cumulative", "total"
    )
    return curve.select(
        "customer_id",
        money("revenue").alias("revenue"),
        money("cumulative").alias("cumulative_revenue"),
        percentage(F.col("cumulative"), F.col("total")).alias("cumulative_percent"),
    )


def category_shift(shop: Shop) -> DataFrame:
    """Return the categories of each customer's first and last purchase, and whether they differ.

    Timestamp ties are broken by item id. A null category counts as a shift.
    """
    purchase = F.struct("order_date", "item_id", "category")
    return (
        shop.lines.join(shop.products, "product_id")
        .join(shop.customer_orders, "order_id")
        .groupBy("customer_id")
        .agg(
            F.min(purchase)["category"].alias("first_category"),
            F.max(purchase)["category"].alias("last_category"),
        )
        .withColumn(
            "category_shift",
            _shift_flag(F.col("first_category"), F.col("last_category")),
        )
    )


def cohort_retention(shop: Shop, months: int = 3) -> DataFrame:
    """Count each cohort's active customers in its registration month and the following months.

    Cancelled orders are excluded, and cohorts with no orders are omitted. Orders are aggregated to
    distinct months before the join, so the data per customer is bounded by the number of months.
    """
    activity = (
        shop.named_orders.filter(is_not_cancelled())
        .groupBy("customer_id")
        .agg(F.collect_set(month_number("order_date")).alias("active_months"))
        .filter(F.size("active_months") > 0)
    )
    customer_cohorts = shop.customers.filter(
        F.col("registration_date").isNotNull()
    ).select("customer_id", month_start("registration_date").alias("cohort"))
    metrics = [
        F.count("*").alias("cohort_size"),
        _count_active_at_offset(0).alias("month_0"),
    ]
    for offset in range(1, months + 1):
        retained = _count_active_at_offset(offset)
        metrics.append(retained.alias(f"month_{offset}"))
        metrics.append(
            percentage(retained, F.count("*")).alias(f"month_{offset}_retention_pct")
        )
    return (
        customer_cohorts.join(activity, "customer_id", "left")
        .groupBy("cohort")
        .agg(*metrics, (F.count("active_months") > 0).alias("has_orders"))
        .filter("has_orders")
        .select(month_label("cohort").alias("cohort_month"), "*")
        .drop("cohort", "has_orders")
    )


def customer_scorecard(shop: Shop) -> DataFrame:
    """Return one row of metrics per listed customer, for account managers and campaigns.

    Tier, risk and category shift are null for customers with too few orders to compute them. Items
    and orders are read once and aggregated to one row per order, from which the metrics are derived.
    """
    purchase = F.when(F.col("listed"), F.struct("item_id", "category"))
    order_summary = (
        shop.lines.join(
            shop.products.withColumn("listed", F.lit(True)), "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            sum_revenue().alias("revenue"),
            F.min(purchase).alias("first"),
            F.max(purchase).alias("last"),
        )
    )
    orders = materialize(
        shop.named_orders.join(order_summary, "order_id", "left"), "orders"
    )

    def select_purchase(agg_func: Callable[[Column], Column], col_name: str) -> Column:
        is_eligible = (
            has_known_customer()
            & F.col("order_date").isNotNull()
            & F.col(col_name).isNotNull()
        )
        return agg_func(F.when(is_eligible, F.struct("order_date", col_name)))[col_name]

    first = select_purchase(F.min, "first")
    last = select_purchase(F.max, "last")
    shift = F.when(first.isNotNull(), _shift_flag(first["category"], last["category"]))
    attributed_orders = orders.filter(has_known_customer())
    scorecard = shop.customers
    for metrics in (
        orders.groupBy("customer_id").agg(
            *_order_counts(), shift.alias("category_shift")
        ),
        _assign_revenue_quartiles(
            customer_totals(attributed_orders.filter(F.col("lines") > 0))
        ),
        customer_gap_summary(attributed_orders.filter(F.col("order_date").isNotNull())),
    ):
        scorecard = scorecard.join(metrics, "customer_id", "left")
    return scorecard.select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        "total_value",
        "quartile_label",
        "status_flag",
        "category_shift",
        (has_known_customer() & F.col("deliveries").eqNullSafe(0)).alias(
            "never_delivered"
        ),
        email_error_reason().isNotNull().alias("invalid_email"),
    )


def _assign_revenue_quartiles(revenue: DataFrame) -> DataFrame:
    return with_ntile(
        revenue, [F.desc("revenue"), "customer_id"], len(TIERS), "quartile"
    ).select(
        "customer_id",
        money("revenue").alias("total_value"),
        "quartile",
        F.element_at(F.lit(list(TIERS)), F.col("quartile")).alias("quartile_label"),
    )


def _shift_flag(first_category: Column, last_category: Column) -> Column:
    return F.when(first_category == last_category, "No").otherwise("Yes")


def _order_counts() -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.count_if(F.col("status") == "DELIVERED").alias("deliveries"),
    ]


def _count_active_at_offset(offset: int) -> Column:
    return F.count_if(
        F.array_contains("active_months", month_number("cohort") + offset)
    )
