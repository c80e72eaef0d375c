"""Test every CLI command end to end, from raw CSV files to stored output."""

import shlex

import pytest

from tallyworks.cli import main
from tallyworks.plans.registry import QUERIES
from tests.messy_tables import messy_tables
from tests.support import write_csv_file, write_csv_tables

ROWS = {
    name: [row for row in rows[:60] if all(value == value for value in row.values())]
    for name, rows in messy_tables(seed=6).items()
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces RAW, OUT and LANDING with temporary directory paths."""
    paths = {"RAW": write_csv_tables(tmp_path / "raw", ROWS)}
    paths |= {"OUT": str(tmp_path / "out"), "LANDING": str(tmp_path / "landing")}
    return lambda command: main(
        [paths.get(arg, arg) for arg in shlex.split(command)], spark
    )


def test_shop_commands(run, tmp_path, capsys):
    assert run("shop-clean --raw RAW --out OUT") == run("shop-load --out OUT") == 0
    assert run("shop-analyse --out OUT") == 0
    assert run("shop-run --raw RAW --out OUT --as-of 2025-12-15") == 0
    assert len(list((tmp_path / "out" / "analyses").iterdir())) == 16

    assert run("shop-import --raw RAW --out OUT") == 0
    assert run("shop-deliver --raw RAW --out OUT --number 2") == 0
    assert run("shop-quality --raw RAW --out OUT") == 0
    assert run("shop-quarantine --raw RAW --out OUT --checked-at 2025-12-15T12:00") == 0
    assert run("shop-period --out OUT --start 2025-03-01 --end 2025-03-31") == 0
    assert (
        run("shop-sql 'SELECT count(*) * :n FROM shop_orders' --out OUT --param n=1001")
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("dates_repaired", "change_pct", "product_rank", "60060")
    )


def test_course_commands(run, tmp_path, capsys):
    assert run("--table-format orc courses-refresh --exports RAW --out OUT") == 0
    assert len(list((tmp_path / "out" / "reports").iterdir())) == 10

    table = "enrolment_activity"
    write_csv_file(
        tmp_path / "landing" / f"{table}.csv", table, [{"enrolment_id": "late"}]
    )
    assert run("--table-format orc courses-merge --raw LANDING --out OUT --strict") == 0
    statement = (
        "SELECT upper(enrolment_id) FROM silver_enrolments WHERE enrolment_id = :id"
    )
    assert (
        run(f"--table-format orc courses-sql '{statement}' --out OUT --param id=late")
        == 0
    )
    assert "LATE" in capsys.readouterr().out
    assert run("--table-format orc courses-audit --out OUT") == 0
    assert "rows_after_dedup" in capsys.readouterr().out


def test_catalog_and_store_commands(run, tmp_path):
    write_csv_file(
        tmp_path / "landing" / "1.csv", "product_catalog", [{"product_id": 1}]
    )
    for command in (
        "catalog-export",
        "catalog-store",
        "stores-export",
        "stores-export-sorted",
    ):
        assert run(f"{command} --raw RAW --out OUT") == 0
    assert run("catalog-upsert --landing LANDING --out OUT") == 0
    assert run("csv-profile --landing LANDING") == 0
    assert run("csv-load --landing LANDING --out OUT --table listings") == 0
    assert run("catalog-attributes --raw RAW --out OUT") == 0
    assert len(list((tmp_path / "out" / "exports").glob("*/_SUCCESS"))) == 3


@pytest.mark.parametrize(
    ("command", "table", "output"),
    [
        ("stream-bronze", "enrolment_activity", "logs"),
        ("stream-completion --raw RAW", "enrolment_activity", "live"),
        ("stream-daily-revenue --raw RAW", "shop_order_items", "live"),
        ("stream-gap-risk", "shop_orders", "live"),
        ("stream-store-revenue", "store_transactions", "live"),
    ],
)
def test_stream_commands(run, tmp_path, command, table, output):
    write_csv_file(tmp_path / "landing" / "1.csv", table, ROWS[table])
    assert run(f"{command} --landing LANDING --out OUT") == 0
    assert list((tmp_path / "out" / output).rglob("*.parquet"))


def test_export_saves_rejected_records(run, spark, tmp_path):
    with (tmp_path / "raw" / "store_transactions.csv").open("a") as file:
        file.write("a short record, made up for the test")
    assert run("stores-export --raw RAW --out OUT") == 0
    rejected_df = spark.read.parquet(
        str(tmp_path / "out/faults/store_transactions/rejected_records")
    )
    assert [row.field_count for row in rejected_df.collect()] == [2]


def test_query_saves_full_result(run, spark, tmp_path):
    assert run("query clean_orders --raw RAW --save OUT") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(ROWS["shop_orders"])


def test_query_validates_arguments_and_reports_truncated_output(run, capsys, caplog):
    spring_period = "spring:2025-03-01..2025-05-31"
    assert (
        run(f"query period_summary --raw RAW --arg named_periods={spring_period}") == 0
    )
    stdout = capsys.readouterr().out
    assert "spring" in stdout and "--save PATH writes the whole result" in stdout
    assert run("query monthly_order_counts --raw RAW --arg as_of=today") == 0
    assert run("query monthly_order_counts --raw RAW --arg as_of=soon") == 1
    assert run("query monthly_order_counts --raw RAW --arg day=today") == 1
    assert (
        "write as_of as YYYY-MM-DD" in caplog.text
        and "takes as_of, not day" in caplog.text
    )


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_failed_job_logs_error_and_exits_nonzero(run, caplog):
    assert run("shop-load --out OUT") == 1
    assert "no complete cleaned files" in caplog.text
    assert run("shop-sql 'SELECT misspelt' --out OUT") == 1
    assert "misspelt" in caplog.text
