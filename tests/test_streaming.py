"""Test that streaming jobs match batch results across restarts and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.operators.cleaning import empty_text_to_null, find_orphans
from tallyworks.plans.commerce import gaps, trends
from tallyworks.plans.commerce.shop import ITEMS, ORDERS, RawShop
from tallyworks.plans.learning import gold, silver
from tallyworks.plans.learning.bronze import COURSES, ENROLMENTS
from tallyworks.plans.stores import transactions
from tallyworks.plans.stores.queries import TRANSACTIONS
from tallyworks.sources import files
from tallyworks.sources.tables import Warehouse
from tallyworks.streaming import commerce, learning, stores
from tallyworks.streaming.feeds import read_feed, run_stream
from tallyworks.streaming.sinks import (
    TieredHistory,
    get_batch_log,
    get_live_table,
    get_rejected_log,
)
from tests.messy_tables import messy_tables
from tests.support import (
    assert_same_rows,
    list_data_files,
    raw_frame,
    collect_tuples,
    narrow_key_range_session,
    write_csv_file,
)

SOURCE_ROWS = messy_tables(seed=4)


@pytest.fixture
def raw(spark):
    return lambda name: raw_frame(spark, name, SOURCE_ROWS[name])


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a third of a table to the landing directory and streams from it."""

    def write_batch(table, batch_id):
        rows = [
            {name: "NaN" if value != value else value for name, value in row.items()}
            for row in SOURCE_ROWS[table][batch_id::3]
        ]
        write_csv_file(tmp_path / "landing" / f"{batch_id}.csv", table, rows)
        return read_feed(spark, str(tmp_path / "landing"), table, files_per_batch=1)

    return write_batch


@pytest.fixture
def run_with_stops(deliver, monkeypatch):
    """Return a runner that fails and retries three batches: two before commit, one just after."""
    commit = files.touch

    def fail_before_commit(spark, marker):
        if "/live/" in marker:
            raise InterruptedError
        commit(spark, marker)

    def fail_after_commit(spark, marker):
        commit(spark, marker)
        if "/live/" in marker:
            raise InterruptedError

    def fail_immediately(*_):
        raise InterruptedError

    def run_batches(table, job):
        for batch_id, failing_commit in enumerate(
            [fail_before_commit, fail_immediately, fail_after_commit]
        ):
            feed = deliver(table, batch_id)
            with monkeypatch.context() as patch:
                patch.setattr(files, "touch", failing_commit)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_stream(job(feed))
            run_stream(job(feed))

    return run_batches


def test_bronze_ingests_each_row_exactly_once(deliver, raw, warehouse, tmp_path):
    for batch_id in range(3):
        run_stream(
            learning.append_bronze_enrolments(deliver(ENROLMENTS, batch_id), warehouse)
        )
        # Delete the commit log entry so the next run replays the batch, as it would after a crash.
        for commit_file in (tmp_path / "warehouse" / "checkpoints").glob(
            f"*/commits/*{batch_id}*"
        ):
            commit_file.unlink()

    bronze_df = learning.read_bronze_enrolments(warehouse)
    assert_same_rows(bronze_df.drop("ingested_at"), empty_text_to_null(raw(ENROLMENTS)))
    assert bronze_df.select("ingested_at").dropna().distinct().count() == 3


def test_superseded_enrolments_are_retracted_from_aggregates(
    run_with_stops, raw, warehouse
):
    run_with_stops(
        ENROLMENTS,
        lambda feed: learning.track_course_completion(feed, raw(COURSES), warehouse),
    )
    live_df = get_live_table(warehouse, learning.COURSE_COMPLETION).read()
    rebuilt_df = silver.build_silver_enrolments(
        raw(ENROLMENTS), silver.Details.read(raw)
    )
    assert_same_rows(
        live_df, gold.course_completion(rebuilt_df).select(live_df.columns)
    )
    assert_same_rows(
        learning.read_deduplicated_enrolments(warehouse),
        silver.clean_enrolments(raw(ENROLMENTS)),
    )


def test_daily_revenue_is_rounded_only_after_final_aggregation(
    run_with_stops, raw, warehouse
):
    run_with_stops(
        ITEMS, lambda feed: commerce.track_daily_revenue(feed, raw(ORDERS), warehouse)
    )
    expected_df = trends.regional_running_revenue(RawShop(raw)).drop("running_total")
    live_df = get_live_table(warehouse, commerce.DAILY_REVENUE).read()
    assert_same_rows(live_df.select(expected_df.columns), expected_df)
    lines_df = raw(ITEMS).join(RawShop(raw).dated_orders, "order_id")
    line_counts_df = lines_df.groupBy(
        "region_code", lines_df.order_date.cast("date")
    ).count()
    assert_same_rows(
        live_df.select("region_code", "order_day", "line_count"), line_counts_df
    )
    assert_same_rows(
        get_batch_log(warehouse, commerce.ORPHAN_ITEMS).read(),
        find_orphans(raw(ITEMS), raw(ORDERS), "order_id"),
    )


def test_late_arriving_orders_split_existing_gaps(run_with_stops, raw, warehouse):
    run_with_stops(ORDERS, lambda feed: commerce.track_gap_risk(feed, warehouse))
    live_df = commerce.get_gap_risk_table(warehouse).read()
    flags_df = (
        gaps.order_gap_risk(RawShop(raw))
        .groupBy("customer_id", "status_flag")
        .avg("days_gap")
    )
    assert_same_rows(
        live_df.select("customer_id", "status_flag", "avg_gap_days"), flags_df
    )
    assert_same_rows(live_df, gaps.customer_gap_summary(RawShop(raw).customer_orders))


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, deliver, warehouse):
    get_live_table(warehouse, commerce.GAP_CHANGES).replace(spark.range(1), version=7)
    with pytest.raises(
        StreamingQueryException, match="ahead of the stream's checkpoint"
    ):
        run_stream(commerce.track_gap_risk(deliver(ORDERS, 0), warehouse))


def test_sales_are_deduplicated_across_batches(run_with_stops, raw, warehouse):
    run_with_stops(
        TRANSACTIONS, lambda feed: stores.track_store_revenue(feed, warehouse)
    )
    live_df = get_live_table(warehouse, stores.STORE_REVENUE).read()
    sales_df = transactions.deduplicate_sales(raw(TRANSACTIONS))
    assert_same_rows(
        live_df.drop("record_count"), transactions.store_revenue(raw(TRANSACTIONS))
    )
    assert_same_rows(
        live_df.drop("total_revenue"), sales_df.groupBy("store_id").count()
    )


def test_history_lookup_reads_four_files_after_thirty_batches(spark, tmp_path):
    output = Warehouse(narrow_key_range_session(spark), str(tmp_path))
    history = TieredHistory(output, "numbers", key="id")
    for batch_id in range(30):
        history.append(
            output.spark.range(batch_id % 10, 80, 10, numPartitions=1), batch_id
        )

    # Corrupt files outside the requested key range, so the read fails without partition pruning.
    for file in list_data_files(tmp_path):
        if file.parent.name != "part=4":
            file.write_bytes(b"ruined for the test")
    result_df = history.read(30, around=output.spark.range(41, 43))
    assert_same_rows(result_df, [(i,) for i in range(40, 50)] * 3)
    assert sum("part=4" in file for file in result_df.inputFiles()) == 4


@pytest.mark.parametrize(
    ("table", "key", "job"),
    [
        (
            ORDERS,
            "customer_id",
            lambda feed, raw, output: commerce.track_gap_risk(feed, output),
        ),
        (
            ITEMS,
            "order_id",
            lambda feed, raw, output: commerce.track_daily_revenue(
                feed, raw(ORDERS), output
            ),
        ),
        (
            ENROLMENTS,
            "enrolment_id",
            lambda feed, raw, output: learning.track_course_completion(
                feed, raw(COURSES), output
            ),
        ),
    ],
)
def test_batch_reads_only_affected_key_ranges(spark, tmp_path, table, key, job):
    output = Warehouse(narrow_key_range_session(spark), str(tmp_path / "out"))

    def run_batch(file_name, rows):
        write_csv_file(tmp_path / "landing" / file_name, table, rows)
        feed = read_feed(output.spark, str(tmp_path / "landing"), table)
        run_stream(
            job(
                feed,
                lambda name: raw_frame(output.spark, name, SOURCE_ROWS[name]),
                output,
            )
        )

    run_batch("1.csv", SOURCE_ROWS[table])
    run_batch("2.csv", [])
    unaffected_files = [
        f
        for f in list_data_files(tmp_path / "out" / "history")
        if f.parent.name != "part=1"
    ]
    assert unaffected_files
    for file in unaffected_files:
        file.write_bytes(b"ruined for the test")
    run_batch("3.csv", [{**SOURCE_ROWS[table][0], key: "X11"}])


def test_malformed_feed_records_are_quarantined_verbatim(spark, tmp_path, warehouse):
    # Synthetic malformed records with an extra field.
    malformed_record = "O3,Smith, J,2025-01-09,PLACED,US-E"
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "a.csv").write_bytes(
        b"\xef\xbb\xbforder_id,customer_id,order_date,status,region_code\r\n"
        b'O1,"a\r\nb",2025-01-01,,\r\n\nO2,"a\r\nb",2025-01-03,,\n'
        + malformed_record.encode()
    )
    run_stream(
        commerce.track_gap_risk(
            read_feed(spark, str(tmp_path / "orders"), ORDERS), warehouse
        )
    )
    live_df = commerce.get_gap_risk_table(warehouse).read()
    assert collect_tuples(live_df, "customer_id", "order_count") == [("a\r\nb", 2)]
    assert collect_tuples(get_rejected_log(warehouse, commerce.GAP_CHANGES).read()) == [
        ("a.csv", "O3", 6, malformed_record)
    ]

    write_csv_file(tmp_path / "enrolments" / "b.csv", ENROLMENTS, [])
    with (tmp_path / "enrolments" / "b.csv").open("a") as file:
        file.write("E1" + "," * 12 + "Yes,surplus")
    feed = read_feed(spark, str(tmp_path / "enrolments"), ENROLMENTS)
    run_stream(learning.append_bronze_enrolments(feed, warehouse))
    assert collect_tuples(
        learning.read_bronze_enrolments(warehouse), "certificate_issued"
    ) == [("Yes,surplus",)]
    assert collect_tuples(
        learning.read_rejected_enrolments(warehouse), "file_name", "field_count"
    ) == [("b.csv", 14)]
