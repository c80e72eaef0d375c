"""Edge case tests for the commerce analyses, with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyworks.errors import ConfigurationError
from tallyworks.plans.commerce import (
    baskets,
    customers,
    gaps,
    periods,
    products,
    quality,
    trends,
)
from tallyworks.plans.commerce.periods import Period
from tallyworks.plans.commerce.shop import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, RawShop
from tests.messy_tables import messy_tables
from tests.support import assert_same_rows, raw_frame, collect_tuples


def make_order(
    customer_id="C",
    when="2025-03-01",
    price="1",
    items="A",
    status="PLACED",
    quantity=1,
):
    """Build an order with one line item for each product ID in `items`."""
    line = {
        "quantity": quantity,
        "unit_price": Decimal(price),
        "discount_percent": Decimal(0),
    }
    header = {"customer_id": customer_id, "order_date": when, "status": status}
    return header, [{**line, "product_id": product_id} for product_id in items]


def make_shop(spark, orders, customer_rows=()):
    order_rows = [
        {**header, "order_id": str(order_index)}
        for order_index, (header, _) in enumerate(orders)
    ]
    item_rows = [
        {**line, "order_id": str(order_index), "item_id": f"{order_index}-{line_index}"}
        for order_index, (_, lines) in enumerate(orders)
        for line_index, line in enumerate(lines)
    ]
    product_ids = sorted({item["product_id"] for item in item_rows})
    product_rows = [
        {"product_id": name, "product_name": name, "category": "Home"}
        for name in product_ids
    ]
    tables = {
        CUSTOMERS: customer_rows,
        PRODUCTS: product_rows,
        ORDERS: order_rows,
        ITEMS: item_rows,
    }
    return RawShop(lambda name: raw_frame(spark, name, tables[name]))


def test_email_validation_is_lenient(spark):
    # These addresses are synthetic.
    expected_reasons = {
        **dict.fromkeys([None, "ab"], "Missing @ symbol"),
        **dict.fromkeys(["a@", "a@@b", "a@b@"], "Missing domain"),
    }
    emails = [*expected_reasons, "@b", "a@b", "a@b@c", "a@ "]
    invalid_df = quality.invalid_emails(
        raw_frame(spark, CUSTOMERS, [{"email": e} for e in emails])
    )
    assert dict(collect_tuples(invalid_df, "email", "reason")) == expected_reasons


def test_extreme_quantities_and_prices_do_not_overflow(spark):
    shop = make_shop(
        spark, [make_order(price="9999999999.99", items="AA", quantity=-(2**31))]
    )
    revenue = float(Decimal("9999999999.99") * -(2**32))
    assert collect_tuples(products.revenue_by_category(shop)) == [("Home", revenue)]
    assert collect_tuples(products.return_rate_by_category(shop)) == [
        ("Home", 2**32, 2**32, 100.0)
    ]


def test_medium_spend_segment_bounds_are_inclusive(spark):
    spends = ["4999.99", "5000", "10000", "10000.01"]
    segments_df = customers.monthly_spend_segments(
        make_shop(spark, [make_order(s, price=s) for s in spends])
    )
    assert collect_tuples(segments_df, "customer_segment", "customer_count") == [
        ("High", 1),
        ("Low", 1),
        ("Medium", 2),
    ]


def test_tied_customers_fill_upper_quartiles_first(spark):
    quartiles_df = customers.customer_value_quartiles(
        make_shop(spark, [make_order(name) for name in "fedcba"])
    )
    assert dict(collect_tuples(quartiles_df, "customer_id", "quartile")) == dict(
        a=1, b=1, c=2, d=2, e=3, f=4
    )


def test_tied_customers_share_cumulative_revenue_percent(spark):
    spends = dict(a="60", b="25", c="25", d="-10")
    shop = make_shop(
        spark, [make_order(name, price=spend) for name, spend in spends.items()]
    )
    pareto_curve = dict(
        collect_tuples(
            customers.revenue_concentration(shop), "customer_id", "cumulative_percent"
        )
    )
    assert pareto_curve == dict(a=60.0, b=110.0, c=110.0, d=100.0)


def test_gaps_are_rounded_before_applying_30_day_threshold(spark):
    second_order_times = {"even": "2025-03-31 01:11:59", "above": "2025-03-31 01:12:00"}
    orders = [make_order(name) for name in ("even", "above", "once", None, "")]
    shop = make_shop(
        spark,
        orders
        + [
            make_order(name, timestamp)
            for name, timestamp in second_order_times.items()
        ],
    )
    expected = [("even", 30.0, "Active"), ("above", 30.1, "At Risk")]

    order_gaps_df = gaps.order_gap_risk(shop)
    customer_gaps_df = gaps.customer_gap_summary(shop.customer_orders)
    assert_same_rows(
        order_gaps_df.select("customer_id", "days_gap", "status_flag"), expected
    )
    assert_same_rows(
        customer_gaps_df.select("customer_id", "avg_gap_days", "status_flag"), expected
    )


def test_gap_summary_includes_same_day_and_cross_day_gaps(spark):
    timestamps = [
        "2025-03-01",
        "2025-03-01",
        "2025-03-01 01:12:00",
        "2025-03-01 23:00:00",
        "03-03-2025",
    ]
    shop = make_shop(spark, [make_order(when=timestamp) for timestamp in timestamps])
    assert_same_rows(
        gaps.customer_gap_summary(shop.customer_orders),
        [
            (
                "C",
                5,
                datetime(2025, 3, 1),
                datetime(2025, 3, 3),
                (0 + 0.1 + 0.9 + 1) / 4,
                "Active",
            )
        ],
    )


def test_cohort_retention_uses_calendar_months(spark):
    registration_dates = dict(
        a=date(2025, 1, 31), b=date(2025, 1, 1), c=date(2025, 1, 2)
    )
    registration_dates["never_orders"] = date(2024, 5, 5)
    customer_rows = [
        {"customer_id": name, "registration_date": day}
        for name, day in registration_dates.items()
    ]
    orders = [
        make_order("a", "2025-02-01"),
        make_order("a", "2025-02-28"),
        make_order("b", status="CANCELLED"),
    ]
    retention_df = customers.cohort_retention(make_shop(spark, orders, customer_rows))
    assert collect_tuples(retention_df) == [("2025-01", 3, 0, 1, 33.33, 0, 0.0, 0, 0.0)]


def test_year_over_year_compares_only_consecutive_years(spark):
    revenue = {2021: "5", 2023: "0", 2024: "8", 2025: "9"}
    shop = make_shop(
        spark,
        [make_order(when=f"{year}-03-01", price=revenue[year]) for year in revenue],
    )
    assert_same_rows(
        trends.revenue_year_over_year(shop).drop("month", "revenue"),
        [(2021, None, None), (2023, None, None), (2024, 0.0, None), (2025, 8.0, 12.5)],
    )


def test_products_bought_together_counts_line_item_pairs(spark):
    pairs_df = baskets.products_bought_together(
        make_shop(spark, [make_order(items="ABA")])
    )
    assert collect_tuples(pairs_df) == [("A", "A", "B", "B", 2)]


def test_bundles_and_copurchase_groups_include_bulk_orders(spark):
    bulk_order = make_order(items=["A", "B", "C", *(f"X{i}" for i in range(400))])
    shop = make_shop(
        spark,
        [*[make_order(items="ABC")] * 4, bulk_order, *[make_order(items="D")] * 5],
    )
    assert_same_rows(
        baskets.product_bundles(shop),
        [(*pair, None, 5, 2.0) for pair in ("AB", "AC", "BC")]
        + [("A", "B", "C", 5, 4.0)],
    )
    groups_df = baskets.copurchase_groups(shop, min_orders=5).filter("group_size > 1")
    assert_same_rows(groups_df, [(product_id, "A", 3) for product_id in "ABC"])


def test_previous_period_has_same_length():
    march = Period.parse("2025-03-01", "2025-03-31")
    assert march.previous() == Period.parse("2025-01-29", "2025-02-28")
    with pytest.raises(ConfigurationError):
        Period(march.end, march.start)


def test_percent_change_is_zero_for_non_positive_baseline(spark):
    orders = [
        make_order(None, price="3"),
        make_order("", items=""),
        make_order(when="2025-02-28", quantity=-1),
    ]
    report_df = periods.period_report(
        make_shop(spark, orders), Period.parse("2025-03-01", "2025-03-01")
    )
    assert_same_rows(
        report_df,
        [
            ("total_orders", 2.0, 1.0, 100.0),
            ("unique_customers", 1.0, 1.0, 0.0),
            ("total_revenue", 3.0, -1.0, 0.0),
        ],
    )


def test_report_calendar_matches_period_summaries(spark):
    tables = messy_tables(seed=1)
    shop = RawShop(lambda name: raw_frame(spark, name, tables[name]))
    periods_by_name, expected = {}, []
    for i, row in enumerate(collect_tuples(periods.period_report_calendar(shop))):
        period = Period(*row[1:3])
        periods_by_name |= {f"own {i}": period, f"before {i}": period.previous()}
        expected += [(f"own {i}", *row[3:6]), (f"before {i}", *row[6:9])]
    assert_same_rows(periods.period_summary(shop, periods_by_name), expected)
