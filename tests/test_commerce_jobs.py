import re
from datetime import date, datetime

import pytest

from tallyworks.errors import DataQualityError, MissingTableError
from tallyworks.plans.commerce import jobs, periods
from tallyworks.plans.commerce.shop import CUSTOMERS, ITEMS, ORDERS, TABLES, RawShop
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.sources.schemas import RAW_SCHEMAS
from tallyworks.sources.tables import Warehouse
from tests.messy_tables import messy_tables
from tests.support import (
    large_table_session,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    raw_frame,
    collect_tuples,
    write_csv_tables,
    write_parquet_tables,
)

ROWS = {name: rows for name, rows in messy_tables(seed=2).items() if name in TABLES}
# After cleaning, orders for customer ID UNKNOWN are indistinguishable from orders with no customer.
ROWS[CUSTOMERS] = [row for row in ROWS[CUSTOMERS] if row["customer_id"] != "UNKNOWN"]
AS_OF = date(2025, 12, 15)
MARCH = periods.Period.parse("2025-03-01", "2025-03-31")


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_csv_tables(tmp_path_factory.mktemp("raw"), ROWS)


@pytest.fixture(scope="module")
def check(tmp_path_factory):
    """Return a function that checks a stored table against a SQL definition on the same raw rows."""
    data_dir = write_parquet_tables(tmp_path_factory.mktemp("typed"), ROWS)

    def assert_matches_definition(table, definition_name):
        df = table.read()
        assert_matches_sql(
            df.columns, df, load_sql_definition(definition_name), data_dir
        )

    return assert_matches_definition


@pytest.fixture(scope="module")
def finished(spark, raw_dir, tmp_path_factory):
    """Return the warehouse from a full CSV run, written over a run that stopped after loading."""
    output = Warehouse(spark, str(tmp_path_factory.mktemp("output")))
    jobs.write_cleaned_files(RawShop.in_folder(spark, raw_dir), output)
    jobs.load_tables(jobs.read_cleaned_files(output), output)
    jobs.run_pipeline(raw_dir, output, AS_OF)
    return output


@pytest.mark.parametrize("name", jobs.get_analyses(AS_OF))
def test_saved_analysis_matches_sql_definition(finished, check, name):
    check(finished.table("analyses", name), name)


def test_pipeline_reports_data_quality_issues(finished, check):
    check(finished.table("quality", "invalid_emails"), "invalid_emails")
    loaded_items_df = jobs.loaded_tables(finished).items
    all_items_df = loaded_items_df.union(
        finished.table("quality", "orphan_items").read()
    )
    assert_same_rows(
        all_items_df.select("item_id"), [(row["item_id"],) for row in ROWS[ITEMS]]
    )


def test_cleaning_is_idempotent(spark, finished, warehouse):
    row_counts = jobs.write_cleaned_files(
        RawShop.in_folder(spark, f"{finished.root}/cleaned"), warehouse
    )
    first_pass = jobs.read_cleaned_files(finished)
    second_pass = jobs.read_cleaned_files(warehouse)
    assert row_counts["orphan_items"] == 0
    for name in TABLES:
        assert_same_rows(second_pass.table(name), first_pass.table(name))


def test_period_filter_is_pushed_down_to_orders_scan(spark, finished):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    shop = jobs.loaded_tables(Warehouse(session, finished.root))
    plan = get_physical_plan(periods.period_report(shop, MARCH))
    assert "GreaterThanOrEqual(order_date,2025-01-29" in plan
    assert "LessThan(order_date,2025-04-01" in plan


def test_period_summary_prunes_partitions_and_filters_items_before_aggregating(
    spark, finished
):
    shop = jobs.loaded_tables(
        Warehouse(large_table_session(spark), finished.root), MARCH.months()
    )
    plan = get_physical_plan(periods.period_summary(shop, {"march": MARCH}))
    assert (
        plan.count("FileScan")
        == len(re.findall(r"PartitionFilters: \[[^]]*= 24303", plan))
        == 3
    )
    assert re.search(
        r"(?s)keys=\[order_id#\d+\], functions=\[partial_sum.*LeftSemi", plan
    )
    assert 0 < shop.items.count() < jobs.loaded_tables(finished).items.count()


def test_cleaned_files_distinguish_empty_and_null_ids(finished):
    ids = {
        product_id
        for (product_id,) in collect_tuples(
            jobs.read_cleaned_files(finished).items, "product_id"
        )
    }
    assert {"", None} <= ids


def test_run_sql_queries_loaded_tables(finished):
    statement = "SELECT count(*) FROM shop_orders WHERE status = ?"
    count_df = jobs.run_sql(finished, statement, ["PLACED"])
    assert collect_tuples(count_df) == [
        (sum(row["status"] == "PLACED" for row in ROWS[ORDERS]),)
    ]


def test_duplicate_key_aborts_load_without_modifying_tables(spark, warehouse):
    def make_shop(tables):
        return RawShop(lambda name: raw_frame(spark, name, tables.get(name, [])))

    jobs.load_tables(make_shop({CUSTOMERS: [{"customer_id": "old"}]}), warehouse)
    with pytest.raises(
        DataQualityError, match="shop_orders: order_id 'twice' is on 2 rows"
    ):
        jobs.load_tables(make_shop({ORDERS: [{"order_id": "twice"}] * 2}), warehouse)
    assert collect_tuples(jobs.loaded_tables(warehouse).customers, "customer_id") == [
        ("old",)
    ]


def test_load_requires_complete_cleaned_files(warehouse):
    with pytest.raises(MissingTableError):
        jobs.load_tables(jobs.read_cleaned_files(warehouse), warehouse)


def test_every_item_is_accepted_or_quarantined_with_all_its_columns(
    spark, raw_dir, warehouse
):
    raw_shop = RawShop.in_folder(spark, raw_dir)
    for checked_at in (datetime(2020, 1, 1), datetime(2025, 12, 15, 12)):
        jobs.quarantine_items(raw_shop, warehouse, checked_at)
    accepted_df = warehouse.table("validated", "accepted").read()
    quarantined_df = warehouse.table("validated", "quarantined").read()
    assert quarantined_df.columns == [*RAW_SCHEMAS[ITEMS].names, "reasons"]
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")), raw_shop.read(ITEMS)
    )
