from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyworks.errors import ConfigurationError, MissingTableError
from tallyworks.session import apply_defaults, run_concurrently
from tallyworks.sources import files, scratch
from tallyworks.sources.partitioned import RANGE_WIDTH_CONF_KEY, KeyedTable
from tallyworks.sources.raw import read_raw
from tallyworks.sources.tables import Warehouse
from tests.support import assert_same_rows, collect_tuples, narrow_key_range_session


def failing(rows):
    """Return a DataFrame that raises an error partway through a write."""
    return rows.withColumn(
        "id", F.when(F.col("id") == 1, F.raise_error("stop")).otherwise(0)
    )


def make_fake_cluster_session(conf):
    """Return a stub YARN session (tests have no cluster) and the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("kind", [Warehouse.table, Warehouse.updatable_table])
def test_replace_overwrites_data_and_schema(spark, tmp_path, kind, file_format):
    table = kind(Warehouse(spark, str(tmp_path), file_format), "layer", "name")
    assert not table.exists()
    for row_count, column in [(3, "a"), (0, "b"), (2, "c")]:
        assert table.replace(spark.range(row_count).toDF(column)) == row_count
        assert (table.read().count(), table.read().columns) == (row_count, [column])


def test_partially_written_table_is_treated_as_missing(spark, warehouse):
    table = warehouse.table("layer", "name")
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(failing(spark.range(3)))
    with pytest.raises(MissingTableError):
        table.read()


def test_updatable_table_supports_self_overwrite_and_survives_failed_write(
    spark, warehouse
):
    table = warehouse.updatable_table("layer", "name")
    table.replace(spark.range(2))
    table.replace(table.read().union(spark.range(2, 3)))
    with pytest.raises(PySparkException):
        table.replace(failing(table.read()).coalesce(1))
    assert_same_rows(table.read(), spark.range(3))

    table.replace(table.read().union(spark.range(3, 4)))
    assert_same_rows(table.read(), spark.range(4))
    with pytest.raises(ValueError, match="already at version 2"):
        table.replace(spark.range(1), version=2)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_keyed_table_recovers_from_interrupted_partition_swap(
    spark, tmp_path, monkeypatch, file_format
):
    session = narrow_key_range_session(spark)
    table = KeyedTable(
        Warehouse(session, str(tmp_path), file_format), "layer", "name", key="id"
    )
    table.replace(session.range(0))
    assert collect_tuples(table.read()) == []

    def append_rows(rows):
        table.update_around(rows, lambda existing_df: existing_df.union(rows))

    def interrupt(*_):
        raise InterruptedError

    append_rows(session.range(25))
    with pytest.raises(PySparkException):
        table.update_around(session.range(3), failing)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", interrupt)
        append_rows(session.range(25, 35))
    for file in (tmp_path / "layer" / "name" / "rows").glob("part=2/part-*"):
        file.unlink()
    assert_same_rows(table.read(), spark.range(35))

    session.conf.set(RANGE_WIDTH_CONF_KEY, 3)
    append_rows(session.range(35, 45))
    assert_same_rows(table.read(), spark.range(45))
    assert_same_rows(table.read_around(session.range(21, 22)), spark.range(20, 30))


def test_cleanup_deletes_only_scratch_directories(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(2), "numbers")
    scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    scratch.release(materialized_df)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert not scratch_dir.exists() and tmp_path.exists()


def test_missing_raw_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="courses.csv"):
        read_raw(spark, str(tmp_path), "courses")


def test_intermediate_results_are_written_to_shared_directory(spark):
    shared_dir = Path(urlparse(scratch.get_shared_folder(spark)).path)
    materialized_df = scratch.materialize(spark.range(2), "numbers")
    assert_same_rows(materialized_df, spark.range(2))
    assert all(
        shared_dir in Path(urlparse(file).path).parents
        for file in materialized_df.inputFiles()
    )
    assert scratch.materialize_if_any(spark.range(0), "nothing") is None


def test_cluster_uses_configured_checkpoint_directory():
    session, checkpoint_dirs = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [scratch.get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_directory():
    session, _ = make_fake_cluster_session({})
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_defaults_do_not_override_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    defaults = {
        "spark.sql.files.maxRecordsPerFile": "9",
        "spark.sql.pivotMaxValues": "9",
    }
    apply_defaults(session, defaults)
    assert [session.conf.get(key) for key in defaults] == ["5", "9"]


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    completed_jobs = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {"bad": lambda: 1 / 0, "good": partial(completed_jobs.append, "good")},
        )
    assert completed_jobs == ["good"]
