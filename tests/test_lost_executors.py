"""Test that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.registry import QUERIES
from tests.support import large_table_session, assert_matches_sql, collect_tuples

# Spark aborts a stage on its fourth failed attempt.
NUM_EXECUTOR_LOSSES = 3


@pytest.mark.parametrize(
    "name",
    [
        "order_gap_risk",
        "revenue_concentration",
        "customer_value_quartiles",
        "product_rank_in_category",
        "order_item_quarantine",
    ],
)
def test_sampled_range_boundaries_and_caches_tolerate_shuffle_loss(
    spark, data_root, name
):
    data_dir = str(data_root / "sf0.01")
    jvm_context = spark._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def run_query():
        result_df = QUERIES[name](large_table_session(spark), data_dir)
        return result_df.columns, collect_tuples(result_df)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_query)
        for _ in range(NUM_EXECUTOR_LOSSES):
            wait([future], timeout=0.35)
            jvm_context.dagScheduler().workerRemoved(
                "worker", host, "lost for the test"
            )

    assert_matches_sql(*future.result(), load_sql_definition(name), data_dir)
