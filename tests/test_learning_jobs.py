from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyworks.errors import ConfigurationError, DataQualityError, MissingTableError
from tallyworks.plans.definitions import load_sql_definition
from tallyworks.plans.learning import gold, jobs
from tallyworks.plans.learning.bronze import (
    BRONZE_TABLES,
    ENROLMENTS,
    INSTRUCTORS,
    LEARNERS,
)
from tallyworks.plans.learning.reports import REPORTS
from tallyworks.plans.learning.silver import SILVER, build_silver_enrolments
from tallyworks.sources import files
from tallyworks.sources.schemas import RAW_SCHEMAS
from tallyworks.sources.tables import Warehouse
from tests.messy_tables import messy_tables
from tests.support import (
    large_table_session,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    raw_frame,
    collect_tuples,
    narrow_key_range_session,
    write_csv_tables,
    write_parquet_tables,
)

SOURCE_ROWS = {
    name: messy_tables(seed=3)[name] for name in (*BRONZE_TABLES, INSTRUCTORS)
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_csv_tables(tmp_path_factory.mktemp("raw"), SOURCE_ROWS)


@pytest.fixture(scope="module")
def typed_dir(tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("typed"), SOURCE_ROWS)


@pytest.fixture(scope="module")
def finished(spark, raw_dir, tmp_path_factory):
    """Build a warehouse with a full refresh from CSV, then rerun each downstream stage separately."""
    lake = Warehouse(spark, str(tmp_path_factory.mktemp("lake")))
    first_run = jobs.refresh(raw_dir, lake)
    for stage in jobs.STAGES[1:]:
        assert jobs.refresh(None, lake, [stage]) == {stage: first_run[stage]}
    return lake


@pytest.mark.parametrize("name", [*gold.GOLD_TABLES, *REPORTS])
def test_gold_tables_and_reports_match_sql_definitions(finished, typed_dir, name):
    df = finished.table("reports" if name in REPORTS else "gold", name).read()
    assert_matches_sql(df.columns, df, load_sql_definition(name), typed_dir)


def test_audit_of_stored_tables_matches_audit_of_raw_tables(finished, typed_dir):
    definitions = {
        "counts": "learning_load_audit",
        "unreadable_values": "learning_unreadable_values",
        "labels": "learning_label_counts",
    }
    assert jobs.save_audit(finished).keys() == definitions.keys()
    for name, definition in definitions.items():
        df = finished.table("audit", name).read()
        assert_matches_sql(df.columns, df, load_sql_definition(definition), typed_dir)


def test_saved_report_preserves_sort_order_across_files(spark, finished):
    jobs.save_reports(Warehouse(large_table_session(spark), finished.root))
    part_files = sorted(
        Path(finished.path("reports", "course_completion_report")).glob("part-*")
    )
    rates = pq.read_table(part_files)["completion_rate_pct"].to_pylist()
    assert len(part_files) > 1
    assert rates == sorted(rates, reverse=True)


@pytest.mark.parametrize("name", BRONZE_TABLES)
def test_bronze_preserves_all_rows_and_raw_values(finished, name):
    bronze_df = finished.table("bronze", name).read()
    expected = [[value or None for value in row.values()] for row in SOURCE_ROWS[name]]
    assert_same_rows(bronze_df.drop("ingested_at"), expected)
    assert bronze_df.select("ingested_at").dropna().distinct().count() == 1


def test_bronze_ingest_overwrites_data_and_schema(tmp_path, warehouse):
    raw_dir = write_csv_tables(tmp_path / "raw", SOURCE_ROWS)
    jobs.ingest_bronze(raw_dir, warehouse)
    (tmp_path / "raw" / "learners.csv").write_bytes(
        b"learner_id,nickname\r\n007,Bee\r\n"
    )
    loaded_at = datetime(2025, 1, 2, 3, 4)

    assert jobs.ingest_bronze(raw_dir, warehouse, loaded_at)[LEARNERS] == 1
    assert collect_tuples(warehouse.table("bronze", LEARNERS).read()) == [
        ("007", "Bee", loaded_at)
    ]


def test_unparseable_values_fail_silver_load_only_in_strict_mode(tmp_path, warehouse):
    tables = {
        ENROLMENTS: [{"enrolment_id": "E", "progress_pct": "45%"}] * 2,
        "courses": [{"course_id": "K"}],
        LEARNERS: [],
        INSTRUCTORS: [],
    }
    jobs.load_raw(write_csv_tables(tmp_path / "raw", tables), warehouse)
    with pytest.raises(DataQualityError, match="progress_pct .* '45%' on 2"):
        jobs.build_silver(warehouse, strict=True)
    assert not jobs.get_silver_table(warehouse).exists()
    assert jobs.build_silver(warehouse) == jobs.SilverLoadResult(
        2, 1, instructor_names_still_blank=1
    )


def test_refresh_raises_on_missing_input_or_unknown_stage(warehouse):
    with pytest.raises(MissingTableError):
        jobs.refresh(None, warehouse, ["gold"])
    for stage in ("bronze", "platinum"):
        with pytest.raises(ConfigurationError):
            jobs.refresh(None, warehouse, [stage])


def test_missing_table_skips_only_dependent_reports(finished, warehouse):
    jobs.register_tables(finished)
    jobs.get_silver_table(warehouse).replace(jobs.get_silver_table(finished).read())

    saved_reports = jobs.save_reports(warehouse)

    assert list(saved_reports) == [
        name for name, (_, source) in REPORTS.items() if source == SILVER
    ]
    with pytest.raises(AnalysisException):
        jobs.run_sql(warehouse, f"SELECT * FROM {gold.COMPLETION}")


def test_parameter_binding_prevents_sql_injection(finished):
    statement = f"SELECT count(*) FROM {SILVER} WHERE enrolment_id = :id"
    assert collect_tuples(jobs.run_sql(finished, statement, {"id": "E0"})) == [(1,)]
    # Simulated SQL injection attempt.
    assert collect_tuples(
        jobs.run_sql(finished, statement, {"id": "E0' OR 'a' = 'a"})
    ) == [(0,)]


def test_merge_matches_full_rebuild_after_interruption(
    spark, finished, tmp_path, monkeypatch
):
    initial_rows = SOURCE_ROWS[ENROLMENTS][::2]
    updates_df = raw_frame(spark, ENROLMENTS, SOURCE_ROWS[ENROLMENTS][1::2])
    lake = Warehouse(spark, str(tmp_path / "lake"))
    raw_dir = write_csv_tables(
        tmp_path / "raw", {**SOURCE_ROWS, ENROLMENTS: initial_rows}
    )
    jobs.refresh(raw_dir, lake, ["bronze", "silver"])
    existing_by_id = {
        row[0]: row for row in collect_tuples(jobs.get_silver_table(lake).read())
    }
    rebuilt_rows = collect_tuples(jobs.get_silver_table(finished).read())

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", interrupt)
        jobs.merge_delivery(updates_df, lake)

    def get_merge_action(row):
        if row[0] not in existing_by_id:
            return "inserted"
        return "unchanged" if existing_by_id[row[0]] == row else "updated"

    assert {get_merge_action(row) for row in rebuilt_rows} == {
        "inserted",
        "unchanged",
        "updated",
    }
    assert_same_rows(
        jobs.merge_delivery(updates_df, lake),
        [(*row, get_merge_action(row)) for row in rebuilt_rows],
    )
    assert_same_rows(
        jobs.merge_delivery(updates_df, lake),
        [(*row, "unchanged") for row in rebuilt_rows],
    )


def test_single_row_merge_rewrites_one_partition(spark, finished, tmp_path):
    lake = Warehouse(narrow_key_range_session(spark), str(tmp_path))
    source = Warehouse(lake.spark, finished.root)
    jobs.get_silver_table(lake).replace(jobs.get_silver_table(source).read())
    data_dir = Path(lake.path("silver", SILVER), "rows")
    files_before = list_data_files(data_dir)

    row = {"enrolment_id": "E1234", "course_id": "K1"}
    dimensions = jobs.read_dimensions(source)
    merged_df = jobs.merge_delivery(
        raw_frame(lake.spark, ENROLMENTS, [row]), lake, dimensions
    )

    assert len({file.parent for file in files_before}) == 8
    assert {file.parent.name for file in files_before ^ list_data_files(data_dir)} == {
        "part=3"
    }
    all_enrolments_df = raw_frame(
        lake.spark, ENROLMENTS, [*SOURCE_ROWS[ENROLMENTS], row]
    )
    assert_same_rows(
        merged_df.drop("merge_action"),
        build_silver_enrolments(all_enrolments_df, dimensions),
    )


def test_refresh_splits_large_file_and_preserves_multiline_field(spark, tmp_path):
    lake = Warehouse(spark.newSession(), str(tmp_path / "lake"))
    lake.spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    title = 'first line\r\n\n"second", line'
    tables = {
        ENROLMENTS: [{"enrolment_id": f"E{i}", "course_id": "K"} for i in range(5000)],
        "courses": [{"course_id": "K", "course_title": title}],
        LEARNERS: [],
        INSTRUCTORS: [],
    }
    jobs.refresh(write_csv_tables(tmp_path / "raw", tables), lake, ["bronze", "silver"])
    assert len(list_data_files(lake.path("bronze", ENROLMENTS))) > 3
    assert collect_tuples(
        jobs.get_silver_table(lake).read().groupBy("course_title").count()
    ) == [(title, 5000)]


def test_bronze_retains_and_logs_records_with_wrong_field_count(
    tmp_path, warehouse, caplog
):
    raw_dir = write_csv_tables(tmp_path / "raw", dict.fromkeys(BRONZE_TABLES, []))
    # Synthetic malformed records: too many fields and too few.
    long_record = "K1,Title,Music,T1,Ash,3,Beginner,1,250"
    short_record = "K2,Title"
    header = ",".join(RAW_SCHEMAS["courses"].names)
    (tmp_path / "raw" / "courses.csv").write_bytes(
        f"{header}\n{long_record}\r\n{short_record}\n".encode()
    )

    assert jobs.ingest_bronze(raw_dir, warehouse)["courses"] == 2
    bronze_df = warehouse.table("bronze", "courses").read()
    assert collect_tuples(bronze_df, "course_id", "price_inr") == [
        ("K1", "1,250"),
        ("K2", None),
    ]
    rejected_df = warehouse.table("rejected", "courses").read()
    assert collect_tuples(rejected_df, "field_count", "record") == [
        (9, long_record),
        (2, short_record),
    ]
    assert "2 records have a wrong number of fields" in caplog.text
