import pyarrow.parquet as pq
import pytest

from tallyworks.plans.stores import jobs, queries, transactions
from tallyworks.plans.stores.queries import TRANSACTIONS
from tests.messy_tables import messy_tables
from tests.support import get_physical_plan, raw_frame, collect_tuples


def test_sales_are_deduplicated_by_transaction_and_price(spark):
    prices = [5.0, 5.0, 7.0, None, 0.0, -0.0, float("nan")]
    rows = [
        {"arrival_no": i, "transaction_id": 1, "price": price}
        for i, price in enumerate(prices)
    ]
    transactions_df = raw_frame(spark, TRANSACTIONS, rows)
    assert transactions.deduplicate_sales(transactions_df).count() == 5
    assert collect_tuples(transactions.store_revenue(transactions_df)) == [(None, 12.0)]


@pytest.mark.parametrize("most_files", [3, 100])
def test_export_is_globally_sorted_in_file_name_order(
    spark, tmp_path, monkeypatch, most_files
):
    monkeypatch.setattr(jobs, "MAX_SORTED_FILES", most_files)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = messy_tables()[TRANSACTIONS]

    assert jobs.export_sorted(
        raw_frame(session, TRANSACTIONS, rows), str(tmp_path)
    ) == len(rows)

    part_files = sorted(tmp_path.glob("part-*"))
    positions = [
        pos
        for file in part_files
        for pos in pq.read_table(file)["sort_position"].to_pylist()
    ]
    assert 1 < len(part_files) <= most_files
    assert positions == list(range(1, len(rows) + 1))


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (queries.electronics_prices, "EqualTo(product_category,Electronics)"),
        (queries.busy_cities, "ReadSchema: struct<city:string>"),
        (queries.transactions_head_tail, "TakeOrderedAndProject"),
        (queries.first_transaction_per_user_day, "partial_min"),
    ],
)
def test_physical_plan_reduces_data_before_shuffle(spark, data_root, query, step):
    assert step in get_physical_plan(query(spark, str(data_root / "sf0.001")))
