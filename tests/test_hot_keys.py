"""Tests for skew handling in joins whose input cannot be pre-aggregated.

Adaptive query execution should split the partition of a hot key that holds a third of the rows.
"""

import re

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.commerce import customers
from tallyworks.plans.commerce.shop import ITEMS, ORDERS, PRODUCTS, RawShop
from tallyworks.plans.learning import silver
from tallyworks.session import tune_joins
from tests.support import large_table_session, get_physical_plan, raw_frame


@pytest.fixture
def session(spark):
    """Return a session with broadcast joins disabled and a 20 KB skewed partition threshold."""
    session = large_table_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    tune_joins(session)
    return session


def make_skewed_facts(session, join_key):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    return session.range(30_000, numPartitions=8).select(
        skewed_key.alias(join_key), F.col("id").cast("string")
    )


def parents(session, table_name, join_key):
    order_fields = {"customer_id": "C", "order_date": "2025-01-01"}
    return raw_frame(
        session, table_name, [{join_key: str(i), **order_fields} for i in range(1000)]
    )


def assert_skew_join_on(df, join_key):
    assert df.collect()
    assert re.search(rf"Join\(skew=true\) \[{join_key}#", get_physical_plan(df))


def test_hot_product_key_triggers_skew_join(session):
    tables = {
        ITEMS: make_skewed_facts(session, "product_id").withColumns(
            {"item_id": F.col("id"), "order_id": F.col("id")}
        ),
        PRODUCTS: parents(session, PRODUCTS, "product_id"),
        ORDERS: parents(session, ORDERS, "order_id"),
    }
    assert_skew_join_on(customers.category_shift(RawShop(tables.get)), "product_id")


def test_hot_course_key_triggers_skew_join(session):
    enrolments_df = make_skewed_facts(session, "course_id")
    courses_df = parents(session, "courses", "course_id")
    enriched_df = silver.with_course(
        enrolments_df, courses_df, raw_frame(session, "instructors")
    )
    assert_skew_join_on(enriched_df, "course_id")
