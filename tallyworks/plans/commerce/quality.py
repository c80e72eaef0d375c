"""Data quality checks that report issues in the raw shop tables without modifying them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.parsing import is_day_first_date, parse_mixed_timestamp
from tallyworks.functions.text import empty_to_null
from tallyworks.functions.times import local_time
from tallyworks.operators.cleaning import find_orphans
from tallyworks.operators.quality import count_by_keys, named_counts, union_all
from tallyworks.plans.commerce.cleaning import normalise_name
from tallyworks.plans.commerce.shop import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, RawShop


def email_error_reason() -> Column:
    """Return the validation error for `email`, or null if it is valid.

    The check is intentionally lenient: `a@b` and `@b` both pass.
    """
    email = F.col("email")
    return F.when(email.isNull() | ~email.contains("@"), "Missing @ symbol").when(
        email.rlike(r"\A[^@]*@@|@\z"), "Missing domain"
    )


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Return customers with an invalid email address, along with the reason."""
    return customers.select(
        "customer_id",
        empty_to_null(F.col("email")).alias("email"),
        email_error_reason().alias("reason"),
    ).filter(F.col("reason").isNotNull())


def item_rules(min_discount: int = 0, max_discount: int = 100) -> dict[str, Column]:
    """Return the violation condition for each row-level item rule. Nulls are not violations."""
    return {
        "discount_out_of_range": ~F.col("discount_percent").between(
            min_discount, max_discount
        ),
        "zero_quantity": F.col("quantity") == 0,
    }


def item_rule_violations(items: DataFrame) -> DataFrame:
    """Return one row per item and violated rule."""
    rules = item_rules()
    is_invalid = rules["discount_out_of_range"] | rules["zero_quantity"]
    return items.filter(is_invalid).withColumn(
        "rule_name", F.explode(_matching_condition_names(rules))
    )


def future_dated_orders(orders: DataFrame, checked_at: datetime) -> DataFrame:
    """Return raw orders dated after `checked_at`, with both the raw and the parsed date."""
    return orders.select(
        "order_id",
        F.col("order_date").alias("raw_order_date"),
        parse_mixed_timestamp(F.col("order_date")).alias("order_date"),
    ).filter(F.col("order_date") > local_time(checked_at))


def unreadable_order_dates(orders: DataFrame) -> DataFrame:
    """Count the orders for each raw date string that parses to null.

    Use this to audit the orders that time-based analyses exclude.
    """
    unparseable = orders.filter(parse_mixed_timestamp(F.col("order_date")).isNull())
    raw_dates = unparseable.select(
        empty_to_null(F.col("order_date")).alias("raw_order_date")
    )
    return count_by_keys(raw_dates, "raw_order_date")


def validate_items(raw: RawShop, checked_at: datetime) -> DataFrame:
    """Return the raw items with `reasons`: comma-separated failed checks, or null if valid."""
    items = raw.read(ITEMS)
    in_future = parse_mixed_timestamp(F.col("order_date")) > local_time(checked_at)
    orders = raw.read(ORDERS).select(
        "order_id", in_future.eqNullSafe(True).alias("in_future")
    )
    products = raw.read(PRODUCTS).select("product_id", F.lit(True).alias("listed"))
    violations = {
        "missing_order": F.col("in_future").isNull(),
        "missing_product": (F.col("product_id") != "") & F.col("listed").isNull(),
        **item_rules(),
        "future_order": F.col("in_future"),
    }
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in violations.items()]
    )
    return (
        items.join(products, "product_id", "left")
        .join(orders, "order_id", "left")
        .select(*items.columns, empty_to_null(reasons).alias("reasons"))
    )


def quality_summary(raw: RawShop, orphan_items: DataFrame | None = None) -> DataFrame:
    """Return five data quality issue counts. Pass `orphan_items` if already materialized."""
    orders = raw.read(ORDERS)
    if orphan_items is None:
        orphan_items = find_orphans(raw.read(ITEMS), orders, "order_id")
    name = F.col("product_name")
    return union_all(
        [
            named_counts(
                orders,
                missing_customer_ids=F.count_if(
                    empty_to_null(F.col("customer_id")).isNull()
                ),
                dates_repaired=F.count_if(is_day_first_date(F.col("order_date"))),
            ),
            named_counts(
                raw.read(PRODUCTS),
                names_changed=F.count_if(
                    (name != "") & ~name.eqNullSafe(normalise_name(name))
                ),
            ),
            named_counts(
                raw.read(CUSTOMERS), invalid_emails=F.count(email_error_reason())
            ),
            named_counts(orphan_items, orphan_items=F.count("*")),
        ]
    )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )
