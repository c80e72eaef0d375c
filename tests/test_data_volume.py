"""Tests that large jobs compress their output and avoid unnecessary full-row shuffles."""

import re
from datetime import date
from pathlib import Path

import pytest
from tallyworks.plans.commerce import customers, jobs, recommendations
from tallyworks.plans.commerce.shop import ITEMS, ORDERS, RawShop
from tallyworks.plans.learning import jobs as learning
from tallyworks.plans.learning.bronze import ENROLMENTS
from tallyworks.plans.learning.silver import SILVER, Details, build_silver_enrolments
from tallyworks.sources import csv_files, partitioned, tables
from tallyworks.sources.scratch import materialize
from tallyworks.sources.tables import Warehouse
from tests.messy_tables import messy_tables
from tests.support import (
    large_table_session,
    assert_same_rows,
    get_physical_plan,
    write_parquet_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("raw"), messy_tables(seed=2))


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(large_table_session(spark), str(tmp_path))


@pytest.fixture
def raw(output, data_dir):
    return RawShop.in_folder(output.spark, data_dir)


@pytest.fixture
def plans(monkeypatch):
    """Capture the plan of the latest write to each directory, keyed by its last two path parts."""
    captured_plans = {}

    def capture_and_overwrite(df, path, *args):
        captured_plans[Path(path).parts[-2:]] = get_physical_plan(df)
        return tables.overwrite(df, path, *args)

    for module in (csv_files, partitioned):
        monkeypatch.setattr(module, "overwrite", capture_and_overwrite)
    return captured_plans


def count_shuffles_by(column, plan):
    return len(
        re.findall(rf"Exchange hashpartitioning\((?:coalesce\()?{column}#", plan)
    )


@pytest.mark.parametrize("setting, suffix", [(None, ".gz"), ("none", ".csv")])
def test_cleaned_files_are_gzipped_unless_compression_is_disabled(
    raw, output, setting, suffix
):
    if setting:
        output.spark.conf.set(jobs.CSV_COMPRESSION_CONF_KEY, setting)
    jobs.write_cleaned_files(raw, output)
    assert {file.suffix for file in Path(output.root, "cleaned").rglob("part-*")} == {
        suffix
    }
    assert_same_rows(jobs.read_cleaned_files(output).items, raw.items)


def test_warehouse_and_scratch_tables_use_zstd(output):
    df = output.spark.range(3)
    table = output.table("layer", "name")
    table.replace(df)
    for stored_df in (table.read(), materialize(df, "numbers")):
        assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {"zstd"}


def test_materialized_totals_avoid_reaggregating_by_customer(raw):
    expected = customers.lifetime_revenue(raw).collect()
    raw.store_totals()
    assert "Exchange" not in get_physical_plan(customers.lifetime_revenue(raw))
    assert_same_rows(customers.lifetime_revenue(raw), expected)


def test_merge_reports_changes_without_shuffling_table(raw, output, plans):
    enrolments_df = raw.read(ENROLMENTS)
    details = Details.read(raw.read)
    in_initial_load = enrolments_df.status.eqNullSafe("Completed")
    learning.get_silver_table(output).replace(
        build_silver_enrolments(enrolments_df.filter(in_initial_load), details)
    )
    merge_result_df = learning.merge_delivery(
        enrolments_df.filter(~in_initial_load), output, details
    )
    assert "Exchange" not in get_physical_plan(merge_result_df)
    assert count_shuffles_by("part", plans[SILVER, "staged"]) == 0
    assert_same_rows(
        learning.get_silver_table(output).read(),
        build_silver_enrolments(enrolments_df, details),
    )


def test_cleaning_joins_full_item_rows_only_for_orphan_candidates(raw, output, plans):
    output.spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    jobs.write_cleaned_files(raw, output)
    plan = plans["cleaned", f"{ITEMS}.csv"]
    assert f"{ORDERS}.parquet" not in plan and "BroadcastHashJoin" in plan
    orphan_items_df = output.table("quality", "orphan_items").read()
    assert_same_rows(orphan_items_df, raw.lines.exceptAll(raw.items))


@pytest.mark.parametrize("parts, shuffles", [(4, 0), (500, 1)])
def test_silver_write_repartitions_only_for_high_partition_counts(
    raw, output, plans, parts, shuffles
):
    output.spark.conf.set(partitioned.NUM_PARTITIONS_CONF_KEY, parts)
    silver_df = build_silver_enrolments(raw.read(ENROLMENTS), Details.read(raw.read))
    learning.get_silver_table(output).replace(silver_df)
    assert count_shuffles_by("part", plans[SILVER, "rows"]) == shuffles
    assert_same_rows(learning.get_silver_table(output).read(), silver_df)


def test_recommendation_candidates_are_not_shuffled_by_product_before_ranking(raw):
    plan = get_physical_plan(
        recommendations.product_recommendations(raw, date(2025, 3, 1))
    )
    assert not re.search(r"hashpartitioning\(customer_id#\d+, product_id#", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
