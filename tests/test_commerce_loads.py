"""Tests for loading malformed exports and incremental batches. The bad records are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from tallyworks.plans.commerce import exports, jobs, queries
from tallyworks.plans.commerce.shop import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, RawShop
from tallyworks.sources.schemas import RAW_SCHEMAS
from tests.support import assert_same_rows, collect_tuples

MALFORMED_ORDER_RECORD = "O2,Smith, J,2025-01-01,PLACED,US-E"
RECORDS = {
    CUSTOMERS: "C1,,,2025-02-30,\n",
    PRODUCTS: "",
    ORDERS: f'O1,"a\r\nb",2025-01-01,PLACED,US-E\r\n{MALFORMED_ORDER_RECORD}\nO3,C1,,,US-W\r\n',
    ITEMS: "I1,O1,,n/a,5,1100\nI2,O1,,two,free,0\nI3,O1,,1,1,250,0\nI4,O1,,1,5\nI5,O9,,0,5,110\n",
}


@pytest.fixture
def raw_dir(tmp_path):
    for name, records in RECORDS.items():
        header = ",".join(RAW_SCHEMAS[name].names)
        (tmp_path / f"{name}.csv").write_bytes(f"{header}\n{records}".encode())
    return str(tmp_path)


def test_load_exports_reconciles_all_records(raw_dir, warehouse):
    for _ in range(2):
        counts_df = exports.load_exports(raw_dir, warehouse)
    assert collect_tuples(counts_df) == [
        (CUSTOMERS, 1, 1, 0),
        (PRODUCTS, 0, 0, 0),
        (ORDERS, 3, 2, 1),
        (ITEMS, 5, 3, 2),
    ]

    def read_table(name, *columns):
        return warehouse.table(exports.LAYER, name).read().select(*columns)

    assert_same_rows(
        read_table(ORDERS, "customer_id", "region_code"),
        [("a\r\nb", "US-E"), ("C1", "US-W")],
    )
    assert ("shop_orders.csv", MALFORMED_ORDER_RECORD) in collect_tuples(
        read_table("rejected_records", "file_name", "record")
    )
    assert_same_rows(
        read_table("unreadable_values", "*"),
        [
            (CUSTOMERS, "C1", "registration_date", "2025-02-30"),
            (ITEMS, "I1", "discount_percent", "1100"),
            (ITEMS, "I2", "quantity", "two"),
            (ITEMS, "I2", "unit_price", "free"),
        ],
    )
    assert_same_rows(
        exports.item_outcomes(warehouse).drop("product_id", "discount_percent"),
        [
            ("I1", "O1", None, Decimal(5), 6, "flagged", "discount_percent"),
            ("I2", "O1", None, None, 6, "flagged", "quantity,unit_price"),
            ("I3", None, None, None, 7, "rejected", None),
            ("I4", None, None, None, 5, "rejected", None),
            ("I5", "O9", 0, Decimal(5), 6, "loaded", None),
        ],
    )


def test_quality_jobs_tolerate_malformed_input(spark, raw_dir, warehouse, caplog):
    violations_df = queries.item_rule_violations(spark, raw_dir).select(
        "item_id", "rule_name"
    )
    assert_same_rows(
        violations_df, [("I5", "discount_out_of_range"), ("I5", "zero_quantity")]
    )
    assert (
        "2 records have a wrong number of fields, and 2 have unreadable values"
        in caplog.text
    )

    row_counts = jobs.quarantine_items(
        RawShop.in_folder(spark, raw_dir), warehouse, datetime(2026, 1, 1)
    )
    assert row_counts == {"accepted": 2, "quarantined": 1}
    rejected_df = warehouse.table("validated", "rejected_records").read()
    assert_same_rows(rejected_df.select("first_field"), [("O2",), ("I3",), ("I4",)])
