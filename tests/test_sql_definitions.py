"""Test deterministic queries against their SQL definitions on sample, messy and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from tallyworks.plans.registry import QUERIES
from tallyworks.session import run_concurrently
from tests.messy_tables import messy_tables
from tests.support import (
    large_table_session,
    collect_tuples,
    write_parquet_tables,
)

# These queries are non-deterministic or read a directory of files, so they are tested separately.
TESTED_ELSEWHERE = {
    "approx_customer_value_cutoffs",
    "approx_monthly_unique_customers",
    "bronze_ingest",
    "catalog_attributes",
    "catalog_folder_scan",
    "catalog_rejected_records",
    "csv_schema_inference",
    "customer_lapse_prediction",
    "dropout_prediction",
    "product_recommendations",
    "shop_export_load",
}
DEFINITIONS = {name: name for name in QUERIES if name not in TESTED_ELSEWHERE}
DEFINITIONS["sql_over_layers"] = "struggling_courses"

# Each line holds a query name and its column types.
RESULT_TYPES = dict(
    map(
        str.split, Path(__file__).with_name("result_types.txt").read_text().splitlines()
    )
)

# Sort columns for each query result. A leading minus sign means descending.
SORT_KEYS = {
    "revenue_by_category": ["-total_revenue"],
    "return_rate_by_category": ["-return_rate_pct"],
    "products_bought_together": ["-times_bought_together"],
    "monthly_order_counts": ["-order_month"],
    "regional_running_revenue": ["region_code", "order_day"],
    "top_customers": ["-total_order_value", "customer_id"],
    "monthly_spend_segments": ["-month_str", "customer_segment"],
    "course_completion_report": ["-completion_rate_pct"],
    "repeat_enrolments": ["-enrolment_count"],
    "course_rank_in_category": ["category", "rank_in_category"],
    "latest_enrolments": ["-attempts"],
    "assessment_difficulty_report": ["pass_rate_pct"],
    "disengaged_learners": ["-days_since_activity"],
    "top_instructors": ["rank_by_completion"],
    "category_completion": ["-total_enrolled"],
    "reenrolment_outcomes": ["-is_reenrolment", "-learner_count"],
    "city_completion": ["-total_learners"],
    "store_revenue": ["store_id"],
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def runs(request, spark, data_root, tmp_path_factory):
    """Run the selected queries concurrently, yielding the data directory and a future per query."""
    session = spark
    if request.param == "sample":
        data_dir = str(data_root / "sf0.001")
    elif request.param == "empty":
        data_dir = write_parquet_tables(tmp_path_factory.mktemp("empty"), {})
    else:
        data_dir = write_parquet_tables(
            tmp_path_factory.mktemp("messy"), messy_tables()
        )
        session = large_table_session(spark)

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return result_df, collect_tuples(result_df)

    tests = [item for item in request.session.items if item.module is request.module]
    query_names = [
        test.callspec.params["name"] for test in tests if "runs" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
    }
    pool.shutdown(cancel_futures=True)


def test_separately_tested_queries_have_expected_column_types(spark, tmp_path):
    data_dir = write_parquet_tables(tmp_path, {})
    queries = {
        name: partial(QUERIES[name], spark, data_dir) for name in TESTED_ELSEWHERE
    }
    actual_types = {
        name: _format_types(df) for name, df in run_concurrently(spark, queries).items()
    }
    assert actual_types == {name: RESULT_TYPES[name] for name in TESTED_ELSEWHERE}


def _format_types(df):
    return "/".join(data_type for _, data_type in df.dtypes)


def _sort_rows(rows, columns, sort_keys):
    for sort_key in reversed(sort_keys):
        index = columns.index(sort_key.removeprefix("-"))
        descending = sort_key.startswith("-")
        rows = sorted(
            rows,
            key=lambda row: (row[index] is not None, row[index]),
            reverse=descending,
        )
    return rows
