"""Date range reports. Cancelled orders are excluded; all unknown customers count as one."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.errors import ConfigurationError
from tallyworks.functions.arithmetic import money, percentage
from tallyworks.functions.times import local_time
from tallyworks.plans.commerce.shop import (
    Shop,
    is_not_cancelled,
    order_totals,
    product_totals,
)
from tallyworks.sources.literal import create_literal_df

METRICS = ("total_orders", "unique_customers", "total_revenue")

_ONE_DAY = timedelta(days=1)
_MAX_BROADCAST_DAYS = 100_000


@dataclass(frozen=True)
class Period:
    """A date range from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ConfigurationError(
                f"a period cannot start on {self.start} and end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> "Period":
        """Parse a period from two `yyyy-MM-dd` date strings."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def months(self) -> range:
        """Return the `month_number` of every month that overlaps the period."""
        first, last = (day.year * 12 + day.month for day in (self.start, self.end))
        return range(first, last + 1)

    def previous(self) -> "Period":
        """Return the immediately preceding period of the same length."""
        end = self.start - _ONE_DAY
        return Period(end - (self.end - self.start), end)

    def holds(self, timestamp: Column) -> Column:
        """Build a filter for timestamps within the period that supports predicate pushdown."""
        return (timestamp >= local_time(self.start)) & (
            timestamp < local_time(self.end + _ONE_DAY)
        )


def period_summary(shop: Shop, periods: Mapping[str, Period]) -> DataFrame:
    """Aggregate orders, customers and revenue per named period. Periods may overlap or be empty."""
    return _aggregate_by_period(shop, periods).withColumn(
        "total_revenue", money("total_revenue")
    )


def period_report(shop: Shop, period: Period) -> DataFrame:
    """Compare each metric with the previous period.

    The percentage change is 0 unless the previous value is positive.
    """
    totals = _aggregate_by_period(
        shop, {"current": period, "previous": period.previous()}
    )

    def compare_metric(metric: str) -> Column:
        current, previous = (
            F.max(F.when(F.col("period_name") == name, F.col(metric)))
            for name in ("current", "previous")
        )
        change = F.when(
            previous > 0, percentage(current - previous, previous, 1)
        ).otherwise(0.0)
        return F.struct(
            F.lit(metric).alias("metric"),
            money(current).alias("current_value"),
            money(previous).alias("previous_value"),
            change.alias("change_pct"),
        )

    return totals.agg(F.array(*map(compare_metric, METRICS)).alias("rows")).select(
        F.inline("rows")
    )


def period_top_products(shop: Shop, period: Period, top_n: int = 3) -> DataFrame:
    """Return the top catalog products by revenue in a period, breaking ties by lowest ID."""
    orders = shop.dated_orders.filter(
        is_not_cancelled() & period.holds(F.col("order_date"))
    )
    items = shop.lines.join(orders, "order_id", "left_semi")
    sort_keys = [F.desc("revenue"), "product_id"]
    top_products = product_totals(items, shop.products).orderBy(*sort_keys).limit(top_n)
    return top_products.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("product_rank"),
        "product_name",
        F.col("net_quantity").alias("total_quantity"),
        money("revenue").alias("product_revenue"),
    )


def period_report_calendar(shop: Shop) -> DataFrame:
    """Return current and previous-period metrics for every day, week and month with orders.

    Each required date span is aggregated once. The result is then fanned out to the reports
    that use it as either their current or their previous period.
    """
    report_mappings = F.array(
        F.struct(F.col("start").alias("period_start"), F.lit(True).alias("own")),
        F.struct(
            F.date_add("start", "days").alias("period_start"), F.lit(False).alias("own")
        ),
    )
    metric_aggs = [
        F.coalesce(F.max(F.when(condition, F.col(metric))), F.lit(0)).alias(
            prefix + metric
        )
        for prefix, condition in (("", F.col("own")), ("prev_", ~F.col("own")))
        for metric in METRICS
    ]
    period_end = F.date_add("period_start", F.col("days") - 1)
    return (
        _aggregate_by_span(shop)
        .select("*", F.inline(report_mappings))
        .groupBy("period_start", period_end.alias("period_end"))
        .agg(*metric_aggs)
        .select(
            _report_type(F.col("period_start"), F.col("period_end")).alias(
                "report_type"
            ),
            "*",
        )
        .filter(F.col("report_type").isNotNull() & (F.col("total_orders") > 0))
        .withColumns(
            {name: money(name) for name in ("total_revenue", "prev_total_revenue")}
        )
    )


def _aggregate_by_period(shop: Shop, periods: Mapping[str, Period]) -> DataFrame:
    if not periods:
        raise ConfigurationError("name at least one period")
    periods_df = create_literal_df(
        shop.orders.sparkSession,
        [(name, period.start, period.end) for name, period in periods.items()],
        "period_name string, start date, end date",
    )
    days = periods_df.select(
        "period_name", F.explode(F.sequence("start", "end")).alias("day")
    )
    can_broadcast = (
        sum(period.days for period in periods.values()) <= _MAX_BROADCAST_DAYS
    )
    days = days.hint("broadcast" if can_broadcast else "merge")

    date_filter = _in_any_period(_merge_periods(periods.values()), F.col("order_date"))
    orders = shop.dated_orders.filter(is_not_cancelled() & date_filter)
    revenue = order_totals(shop.lines.join(orders, "order_id", "left_semi"))
    orders = _with_revenue(orders, revenue).join(days, "day")
    # Add a placeholder row per period so that periods with no orders still appear in the result.
    padded = orders.unionByName(
        periods_df.select("period_name"), allowMissingColumns=True
    )
    return padded.groupBy("period_name").agg(
        F.count("customer_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"),
    )


def _merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods and return them sorted by start date."""
    merged: list[Period] = []
    for period in sorted(periods, key=lambda period: period.start):
        if merged and period.start - _ONE_DAY <= merged[-1].end:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return merged


def _in_any_period(periods: list[Period], timestamp: Column) -> Column:
    """Combine the period filters in a balanced OR tree to keep the expression shallow."""
    mid = len(periods) // 2
    if not mid:
        return periods[0].holds(timestamp)
    return _in_any_period(periods[:mid], timestamp) | _in_any_period(
        periods[mid:], timestamp
    )


def _with_revenue(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return `customer_id`, `day` and `revenue` for each order, including orders with no items."""
    return orders.join(revenue, "order_id", "left").select(
        "customer_id", F.col("order_date").cast("date").alias("day"), "revenue"
    )


def _aggregate_by_span(shop: Shop) -> DataFrame:
    """Aggregate the metrics for each date span with at least one order.

    Order counts and revenue roll up from daily totals. Distinct customer counts are not additive,
    so each customer's order dates are deduplicated once before being exploded into spans. The
    collected set is bounded by the number of calendar days.
    """
    spans = F.inline(_spans_containing(F.col("day")))
    orders = shop.dated_orders.filter(is_not_cancelled())
    additive_metrics = (
        _with_revenue(orders, shop.revenue_per_order)
        .groupBy("day")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .select("*", spans)
        .groupBy("start", "days")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    customer_counts = (
        orders.groupBy("customer_id")
        .agg(F.collect_set(F.col("order_date").cast("date")).alias("order_days"))
        .select("customer_id", F.explode("order_days").alias("day"))
        .select("customer_id", spans)
        .groupBy("start", "days")
        .agg(F.count_distinct("customer_id").alias("unique_customers"))
    )
    return additive_metrics.join(customer_counts, ["start", "days"])


def _spans_containing(day: Column) -> Column:
    """Return the distinct reporting and comparison spans (`start`, `days`) that contain `day`.

    A day or week is compared with the previous day or week. A month is compared with a span of
    equal length, which can start two months earlier: the span before March starts on 29 January
    in a non-leap year.
    """

    def make_span(start: Column, days: Column) -> Column:
        return F.struct(start.alias("start"), days.alias("days"))

    def days_in_month(month: Column) -> Column:
        return F.dayofmonth(F.last_day(month))

    def make_previous_span(month: Column) -> Column:
        start = F.date_sub(month, days_in_month(month))
        return F.when(start <= day, make_span(start, days_in_month(month))).otherwise(
            single_day
        )

    single_day = make_span(day, F.lit(1))
    current_month = F.trunc(day, "month")
    return F.array_distinct(
        F.array(
            single_day,
            make_span(F.trunc(day, "week"), F.lit(7)),
            make_span(current_month, days_in_month(current_month)),
            make_previous_span(F.add_months(current_month, 1)),
            make_previous_span(F.add_months(current_month, 2)),
        )
    )


def _report_type(start: Column, end: Column) -> Column:
    """Classify a date range as daily, weekly or monthly, or null if it is not a calendar period."""
    return (
        F.when(start == end, "daily")
        .when(
            (start == F.trunc(start, "week")) & (end == F.date_add(start, 6)), "weekly"
        )
        .when(
            (start == F.trunc(start, "month")) & (end == F.last_day(start)), "monthly"
        )
    )
