"""Streaming commerce jobs: daily revenue per region and order gaps per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyworks.functions.arithmetic import money
from tallyworks.operators.cleaning import find_orphans
from tallyworks.plans.commerce.cleaning import clean_orders
from tallyworks.plans.commerce.gaps import customer_gap_summary
from tallyworks.plans.commerce.shop import ORDERS, RawShop, sum_revenue
from tallyworks.sources.partitioned import KeyedTable
from tallyworks.sources.tables import Warehouse
from tallyworks.streaming.sinks import (
    TieredHistory,
    get_batch_log,
    materialize_for_batch,
    maintain_live_table,
)

DAILY_REVENUE = "regional_daily_revenue"
GAP_CHANGES = "customer_gap_changes"
ORPHAN_ITEMS = "orphan_items"


def index_orders(orders_df: DataFrame, warehouse: Warehouse) -> int:
    """Write each raw order's region and day, range-partitioned by ID, for `track_daily_revenue`."""
    order_day = F.col("order_date").cast("date").alias("order_day")
    return _get_order_index(warehouse).replace(
        clean_orders(orders_df).select("order_id", "region_code", order_day)
    )


def track_daily_revenue(
    items_df: DataFrame, orders_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Update revenue per region and day as items arrive. `orders_df` is a static raw table.

    Orders are indexed on the first run; call `index_orders` again if they change. Each batch is
    aggregated by order and reads only the matching key ranges of the index. Items with no matching
    order go to the `ORPHAN_ITEMS` log. The table stores the unrounded sum as `exact_revenue` so
    that rounding errors do not accumulate.
    """
    orphan_log = get_batch_log(warehouse, ORPHAN_ITEMS)
    order_index = _get_order_index(warehouse)
    if not order_index.exists():
        index_orders(orders_df, warehouse)

    def merge_batch(
        batch_df: DataFrame, batch_id: int, current_df: DataFrame | None
    ) -> DataFrame:
        order_totals_df = batch_df.groupBy("order_id").agg(
            F.count("*").alias("line_count"), sum_revenue().alias("exact_revenue")
        )
        sales_df = materialize_for_batch(
            order_totals_df.join(order_index.read_around(batch_df), "order_id"),
            warehouse,
            "sales",
        )
        orphan_log.append(find_orphans(batch_df, sales_df, "order_id"), batch_id)

        if current_df is not None:
            sales_df = sales_df.unionByName(current_df, allowMissingColumns=True)
        return (
            sales_df.filter(F.col("order_day").isNotNull())
            .groupBy("region_code", "order_day")
            .agg(
                F.sum("line_count").alias("line_count"),
                money(F.sum("exact_revenue")).alias("daily_revenue"),
                F.sum("exact_revenue").alias("exact_revenue"),
            )
        )

    return maintain_live_table(items_df, warehouse, DAILY_REVENUE, merge_batch)


def track_gap_risk(orders_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update each customer's mean gap between orders, allowing for out-of-order arrival.

    A running aggregate is not enough: a late order splits a gap, and gaps are rounded individually.
    Instead, order timestamps are retained and each batch recomputes only the affected customers.
    The results are upserted into the matching partitions of the gap risk table (see
    `get_gap_risk_table`) and written to the live table `GAP_CHANGES`.
    """
    history = TieredHistory(warehouse, "order_times", key="customer_id")
    risk_table = get_gap_risk_table(warehouse)

    def merge_batch(
        batch_df: DataFrame, batch_id: int, previous_changes_df: DataFrame | None
    ) -> DataFrame:
        new_orders_df = RawShop({ORDERS: batch_df}.get).customer_orders
        order_times_df = materialize_for_batch(
            new_orders_df.drop("order_id"), warehouse, "order_times"
        )
        history.append(order_times_df, batch_id)

        affected_ids_df = order_times_df.select("customer_id").distinct()
        affected_history_df = history.read(batch_id + 1, around=order_times_df).join(
            affected_ids_df, "customer_id", "left_semi"
        )
        changes_df = materialize_for_batch(
            customer_gap_summary(affected_history_df), warehouse, "gaps"
        )
        if previous_changes_df is None:
            risk_table.replace(changes_df)
        else:
            risk_table.upsert(changes_df)
        return changes_df

    return maintain_live_table(orders_df, warehouse, GAP_CHANGES, merge_batch)


def get_gap_risk_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table `track_gap_risk` maintains: one row per customer with two or more orders."""
    return KeyedTable(warehouse, "live", "customer_gap_risk", key="customer_id")


def _get_order_index(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "history", "order_days", key="order_id")
