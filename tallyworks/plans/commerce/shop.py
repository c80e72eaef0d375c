"""Cleaned shop tables and the business definitions shared by all analyses."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.cleaning import drop_orphans, empty_text_to_null
from tallyworks.plans.commerce.cleaning import (
    UNKNOWN_CUSTOMER,
    clean_orders,
    clean_products,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.raw import RawFolder
from tallyworks.sources.scratch import materialize

CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ITEMS = "shop_order_items"
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)

_TABLE_ATTRIBUTES = {
    CUSTOMERS: "customers",
    PRODUCTS: "products",
    ORDERS: "orders",
    ITEMS: "items",
}


def sum_revenue() -> Column:
    """Sum item revenue, net of discounts and returns, as an exact decimal.

    Items with a null quantity, price or discount are skipped; if all are, the sum is null.
    """
    revenue_cents = (
        F.col("quantity") * F.col("unit_price") * (100 - F.col("discount_percent"))
    )
    return F.sum(revenue_cents) * Decimal("0.01")


def order_totals(items: DataFrame) -> DataFrame:
    """Sum `revenue` per `order_id`. Aggregating before joins avoids skew from large orders."""
    return items.groupBy("order_id").agg(sum_revenue().alias("revenue"))


def customer_totals(sales: DataFrame) -> DataFrame:
    """Sum `revenue` per `customer_id`."""
    return sales.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))


def product_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and unit totals for each catalog product that has order items.

    Items are aggregated before the join to avoid skew from popular products.
    """
    quantity = F.col("quantity").cast("bigint")
    totals = items.groupBy("product_id").agg(
        sum_revenue().alias("revenue"),
        F.sum(quantity).alias("net_quantity"),
        F.sum(F.abs(quantity)).alias("moved_units"),
        F.sum(F.greatest(-quantity, F.lit(0))).alias("returned_units"),
    )
    return totals.join(products, "product_id")


def has_known_customer() -> Column:
    """Check that an order's customer ID is not `UNKNOWN`. It need not be in the customer table."""
    return F.col("customer_id") != UNKNOWN_CUSTOMER


def is_not_cancelled() -> Column:
    """Check that an order has a non-null status other than `CANCELLED` (exact match)."""
    return F.col("status") != "CANCELLED"


class Shop:
    """Already cleaned shop tables, loaded lazily by name through `read`."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = cache(read)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @cached_property
    def lines(self) -> DataFrame:
        """Order items, possibly including orphans. Use in plans that already join to orders."""
        return self.read(ITEMS)

    @cached_property
    def items(self) -> DataFrame:
        """Order items with a matching order."""
        return self.lines

    @cached_property
    def revenue_per_order(self) -> DataFrame:
        """The `order_totals` of all items."""
        return order_totals(self.lines)

    @cached_property
    def sales(self) -> DataFrame:
        """Orders that have at least one item, with their `revenue`."""
        return self.orders.join(self.revenue_per_order, "order_id")

    @cached_property
    def named_orders(self) -> DataFrame:
        """Orders with a customer ID. Only raw data distinguishes a literal `UNKNOWN` from no ID."""
        return self.orders.filter(has_known_customer())

    @cached_property
    def named_sales(self) -> DataFrame:
        """Sales restricted to `named_orders`."""
        return self.sales.filter(has_known_customer())

    @cached_property
    def known_revenue(self) -> DataFrame:
        """Revenue per customer, excluding `UNKNOWN`."""
        return customer_totals(self.sales.filter(has_known_customer()))

    @property
    def named_revenue(self) -> DataFrame:
        """Revenue per customer, computed from `named_sales`."""
        return self.known_revenue

    @cached_property
    def dated_orders(self) -> DataFrame:
        """Orders with a successfully parsed date."""
        return self.orders.filter(F.col("order_date").isNotNull())

    @cached_property
    def dated_sales(self) -> DataFrame:
        """Sales with a successfully parsed date."""
        return self.sales.filter(F.col("order_date").isNotNull())

    @cached_property
    def customer_orders(self) -> DataFrame:
        """The order ID, customer ID and date of orders with a known customer and non-null date."""
        known_customer_orders = self.dated_orders.filter(has_known_customer())
        return known_customer_orders.select("order_id", "customer_id", "order_date")

    @cached_property
    def product_sales(self) -> DataFrame:
        """The `product_totals` over all orders."""
        return product_totals(self.items, self.products)

    def table(self, name: str) -> DataFrame:
        """Return one of the four cleaned tables by its raw table name."""
        return getattr(self, _TABLE_ATTRIBUTES[name])

    def described_items(self) -> DataFrame:
        """Enrich items with the order's customer and date, and the catalog product name if any."""
        return (
            self.lines.join(self.orders, "order_id")
            .join(self.products, "product_id", "left")
            .select(*self.lines.columns, "customer_id", "order_date", "product_name")
        )

    def store_totals(self) -> None:
        """Materialize the order, product and customer totals for reuse across analyses."""
        totals = {"sales": self.sales, "product-sales": self.product_sales}
        writes = {
            label: partial(materialize, df, label) for label, df in totals.items()
        }
        self.sales, self.product_sales = run_concurrently(
            self.sales.sparkSession, writes
        ).values()
        known_sales = self.sales.filter(has_known_customer())
        self.known_revenue = materialize(customer_totals(known_sales), "customer-sales")


class RawShop(Shop):
    """Raw shop tables, cleaned as part of each plan that uses them. `read` returns the raw data."""

    def __init__(
        self, read: Callable[[str], DataFrame], folder: RawFolder | None = None
    ):
        super().__init__(read)
        self._folder = folder

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "RawShop":
        folder = RawFolder(spark, data_dir)
        return cls(folder.read, folder)

    def faults(self, table_names: Sequence[str]) -> dict[str, DataFrame]:
        """Parse the given tables and return their rejected records and unparseable values."""
        if self._folder is None:
            return {}
        self._folder.read_all(table_names)
        return self._folder.faults()

    @cached_property
    def customers(self) -> DataFrame:
        return empty_text_to_null(self.read(CUSTOMERS), keep=["customer_id"])

    @cached_property
    def products(self) -> DataFrame:
        return clean_products(self.read(PRODUCTS))

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.read(ORDERS))

    @cached_property
    def named_orders(self) -> DataFrame:
        return clean_orders(self.read(ORDERS).filter(F.col("customer_id") != ""))

    @cached_property
    def named_sales(self) -> DataFrame:
        return self.named_orders.join(self.revenue_per_order, "order_id")

    @property
    def named_revenue(self) -> DataFrame:
        return customer_totals(self.named_sales)

    @cached_property
    def items(self) -> DataFrame:
        return drop_orphans(self.lines, self.orders, "order_id")

    @cached_property
    def dated_orders(self) -> DataFrame:
        # Predicate pushdown inlines a column's expression into every filter on it, but stops at an
        # explode. This barrier ensures each date is parsed once, however many filters follow.
        parsed = self.orders.withColumn("order_date", F.explode(F.array("order_date")))
        return parsed.filter(F.col("order_date").isNotNull())

    @cached_property
    def dated_sales(self) -> DataFrame:
        return self.dated_orders.join(self.revenue_per_order, "order_id")
