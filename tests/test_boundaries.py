"""Test each rule's boundary cases against hand-computed results. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyworks.plans.registry import QUERIES
from tallyworks.sources.schemas import RAW_SCHEMAS
from tests.support import assert_same_rows, collect_tuples, write_parquet_tables


def rows(table_or_cols, *values):
    column_names = (
        RAW_SCHEMAS[table_or_cols].names
        if table_or_cols in RAW_SCHEMAS
        else table_or_cols.split()
    )
    return [dict(zip(column_names, row)) for row in values]


def items(*values):
    return rows(
        "shop_order_items",
        *[(*row[:4], Decimal(row[4]), Decimal(row[5])) for row in values],
    )


TABLES = {
    "shop_customers": rows(
        "shop_customers",
        ("A", "Ann", "a@b"),
        ("B", "", "b@"),
        ("C", "Cy", "c@d"),
        ("UNKNOWN", "Una", "u@v", date(2025, 11, 30)),
    ),
    "shop_products": rows(
        "shop_products", ("P", "Pen", "Home"), ("", "Blank", "Books")
    ),
    "shop_orders": rows(
        "shop_orders",
        ("", "A", "2024-12-14 23:59:59", "DELIVERED"),
        ("O1", "A", "15-12-2024", "PLACED"),
        ("O2", "B", "2025-12-15 12:00:00", "DELIVERED "),
        ("O3", "UNKNOWN", "2025-12-15 12:00:01", "PLACED"),
        ("O4", None, "31-02-2025", None),
        ("O5", "gone", "", None),
    ),
    "shop_order_items": items(
        ("I0", "", "", 1, 100, 0),
        ("I1", "O1", "P", 1, 1, 0),
        ("I2", "O2", "P", 1, 101, 0),
        ("I3", "O2", "P", -3, 9, 100),
        ("I4", "O3", "", -1, 50, 110),
        ("I5", "O4", "unlisted", 1, 999, 0),
        ("I6", "orphan", "P", 0, 1, 0),
    ),
    "learners": rows("learner_id city", ("L1", "Elm"), ("L2", "elm"), ("L3", "")),
    "courses": rows(
        "course_id instructor_id instructor_name",
        *[(f"K{n}", f"T{n}", f"N{n}") for n in range(6)],
    ),
    "instructors": rows("instructors", *[(f"T{n}", "unused") for n in range(6)]),
    "enrolment_activity": rows(
        "enrolment_id learner_id course_id status attempts",
        ("E0", "L1", "K0", "Completed", "1"),
        ("E1", "L1", "K0", "completed", "3"),
        *[("E2", "L2", "K1", "Completed", "2")] * 2,
        ("E3", "L1", "K2", "Dropped", "1"),
        *[
            (f"E{n + 1}", "L3", f"K{n}", "Completed" if n == 3 else None, "1")
            for n in (3, 4, 5)
        ],
    ),
    "store_transactions": rows(
        "arrival_no status amount region priority product_category raw_timestamp base_price price",
        (
            1,
            "Completed",
            1000,
            "North",
            None,
            "Electronics",
            "2025-10-01T08:00:00",
            " 100 ",
            2.5,
        ),
        (
            2,
            "Completed",
            1001,
            "north",
            "High",
            "electronics",
            "2025-10-01",
            "1e2",
            3.5,
        ),
        (3, None, 1001, None, "high", None, "2025-10-32 08:00:00", "1,049.00", 4.5),
    ),
    "user_accounts": rows(
        "user_id age subscription username email",
        (1, 17, "Premium", "", "a@b"),
        (2, 18, "Premium", " ", ""),
        (3, 30, "Premium", None, "a@b"),
        (4, 31, "Premium", "x", None),
        (5, 20, "premium", "y", "junk"),
    ),
}

# Query name -> (columns to compare, all expected rows).
EXPECTED_RESULTS = {
    "top_customers": (
        "*",
        [("A", "Ann", 101.0), ("B", None, 101.0), ("UNKNOWN", "Una", 5.0)],
    ),
    "revenue_by_category": ("*", [("Books", 105.0), ("Home", 102.0)]),
    "monthly_order_counts": ("*", [("2025-12", 2), ("2024-12", 1)]),
    "customers_never_delivered": ("*", [("B", None)]),
    "net_returned_products": ("*", [("P", "Pen", -1)]),
    "category_shift": (
        "*",
        [("A", "Books", "Home", "Yes"), ("B", "Home", "Home", "No")],
    ),
    "cohort_retention": ("cohort_month month_0 month_1", [("2025-11", 0, 1)]),
    "customer_scorecard": (
        "*",
        [
            ("A", 2, 101.0, "Platinum", "Active", "Yes", False, False),
            ("B", 1, 101.0, "Gold", None, "No", True, True),
            ("C", 0, None, None, None, None, False, False),
            ("UNKNOWN", 1, None, None, None, None, False, False),
        ],
    ),
    "orphan_order_items": ("item_id", [("I6",)]),
    "item_rule_violations": (
        "item_id rule_name",
        [("I4", "discount_out_of_range"), ("I6", "zero_quantity")],
    ),
    "future_dated_orders": ("order_id", [("O3",)]),
    "unreadable_order_dates": ("*", [("31-02-2025", 1), (None, 1)]),
    "key_violations": (
        "column_name key_value violation n_rows",
        [
            ("enrolment_id", "E2", "duplicate_key", 2),
            ("order_id", "orphan", "missing_parent", 1),
            ("product_id", "unlisted", "missing_parent", 1),
        ],
    ),
    "top_instructors": (
        "rank_by_completion instructor_name avg_completion_rate_pct",
        [
            (1, "N1", 100.0),
            (1, "N3", 100.0),
            (2, "N0", 50.0),
            (3, "N2", 0.0),
            (3, "N4", 0.0),
        ],
    ),
    "city_completion": (
        "*",
        [("Elm", 1, 3, 33.33), ("elm", 1, 1, 100.0), (None, 1, 3, 33.33)],
    ),
    "repeat_enrolments": (
        "learner_id course_id enrolment_count max_attempts",
        [("L1", "K0", 2, 3)],
    ),
    "standardize_transactions": (
        "status event_time final_price",
        [
            ("Completed", datetime(2025, 10, 1, 8), 118.0),
            ("Completed", datetime(2025, 10, 1), None),
            ("Unknown", None, None),
        ],
    ),
    "complete_transactions": ("arrival_no", []),
    "electronics_prices": ("price", [(2.5,)]),
    "large_completed_transactions": ("arrival_no", [(2,)]),
    "north_or_high_priority": ("arrival_no", [(1,), (2,)]),
    "young_premium_users": ("user_id", [(2,), (3,)]),
    "valid_contacts": ("user_id", [(2,), (5,)]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("by-hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        collect_tuples(QUERIES[name](spark, data_dir), *columns.split()), expected
    )
