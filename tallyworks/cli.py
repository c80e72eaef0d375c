"""CLI with one subcommand per job. Jobs log row counts and display or save their results."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import MissingTableError, TallyworksError
from tallyworks.operators.quality import profile
from tallyworks.plans.catalog import jobs as catalog
from tallyworks.plans.catalog.attributes import save_attributes
from tallyworks.plans.commerce import deliveries, exports
from tallyworks.plans.commerce import jobs as shop
from tallyworks.plans.commerce.periods import Period
from tallyworks.plans.commerce.shop import TABLES, RawShop
from tallyworks.plans.learning import jobs as courses
from tallyworks.plans.registry import (
    QUERIES,
    get_query_arguments,
    parse_query_arguments,
)
from tallyworks.plans.stores import jobs as stores
from tallyworks.session import build_session
from tallyworks.sources.inference import (
    describe_inferred,
    load_inferred,
    read_csv_inferred,
)
from tallyworks.sources.raw import RawFolder
from tallyworks.sources.tables import Warehouse
from tallyworks.streaming.commerce import (
    index_orders,
    track_daily_revenue,
    track_gap_risk,
)
from tallyworks.streaming.feeds import read_feed, run_stream
from tallyworks.streaming.learning import (
    append_bronze_enrolments,
    track_course_completion,
)
from tallyworks.streaming.stores import track_store_revenue

log = logging.getLogger("tallyworks")

SHOWN_ROWS = 40


def shop_run(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw shop files, load the typed tables and save all sixteen analyses."""
    shop.run_pipeline(
        args.raw, _create_warehouse(spark, args), args.as_of or date.today()
    )


def shop_clean(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned shop files and report invalid emails and orphaned order items."""
    shop.write_cleaned_files(
        RawShop.in_folder(spark, args.raw), _create_warehouse(spark, args)
    )


def shop_load(spark: SparkSession, args: Namespace) -> None:
    """Load the cleaned shop files into typed tables."""
    warehouse = _create_warehouse(spark, args)
    shop.load_tables(shop.read_cleaned_files(warehouse), warehouse)


def shop_import(spark: SparkSession, args: Namespace) -> None:
    """Ingest the raw shop exports without cleaning and show read, stored and rejected counts."""
    _show_rows(exports.load_exports(args.raw, _create_warehouse(spark, args)))


def shop_deliver(spark: SparkSession, args: Namespace) -> None:
    """Apply an incremental batch of one or more raw shop tables to the loaded tables."""
    raw_folder = RawFolder(spark, args.raw)
    warehouse = _create_warehouse(spark, args)
    tables = raw_folder.read_all(filter(raw_folder.has, TABLES))
    if not tables:
        raise MissingTableError(f"{args.raw} holds none of {', '.join(TABLES)}")
    warehouse.replace_all(f"faults/delivery_{args.number}", raw_folder.faults())
    deliveries.apply_delivery(tables, args.number, warehouse)


def shop_analyse(spark: SparkSession, args: Namespace) -> None:
    """Save the sixteen analyses of the loaded shop tables."""
    shop.save_analyses(_create_warehouse(spark, args), args.as_of or date.today())


def shop_quality(spark: SparkSession, args: Namespace) -> None:
    """Save and show the data quality report for the raw shop files."""
    warehouse = _create_warehouse(spark, args)
    shop.save_quality_report(RawShop.in_folder(spark, args.raw), warehouse)
    _show_rows(warehouse.table("quality", "summary").read())


def shop_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the raw order items into accepted and quarantined records."""
    raw_shop = RawShop.in_folder(spark, args.raw)
    shop.quarantine_items(
        raw_shop, _create_warehouse(spark, args), args.checked_at or datetime.now()
    )


def shop_period(spark: SparkSession, args: Namespace) -> None:
    """Save and show metrics and top products for a date range, using the loaded shop tables."""
    warehouse = _create_warehouse(spark, args)
    for table_name in shop.save_period_report(warehouse, Period(args.start, args.end)):
        _show_rows(warehouse.table("period", table_name).read())


def shop_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the loaded shop tables."""
    _save_or_show(
        shop.run_sql(_create_warehouse(spark, args), args.statement, dict(args.param)),
        args.save,
    )


def courses_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the bronze, silver and gold layers and the reports from the course exports."""
    courses.refresh(
        args.exports, _create_warehouse(spark, args), args.stages, args.strict
    )


def courses_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental batch of enrolment_activity into the silver table."""
    batch_df = _read_raw_table(spark, args, "enrolment_activity")
    courses.merge_delivery(batch_df, _create_warehouse(spark, args), strict=args.strict)


def courses_audit(spark: SparkSession, args: Namespace) -> None:
    """Save and show data quality issues and label counts for the stored course tables."""
    warehouse = _create_warehouse(spark, args)
    for table_name in courses.save_audit(warehouse):
        _show_rows(warehouse.table("audit", table_name).read())


def courses_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the silver and gold tables."""
    _save_or_show(
        courses.run_sql(
            _create_warehouse(spark, args), args.statement, dict(args.param)
        ),
        args.save,
    )


def catalog_export(spark: SparkSession, args: Namespace) -> None:
    """Export the cleaned catalog as CSV."""
    path = _create_warehouse(spark, args).path("exports", "catalog.csv")
    catalog.export_clean_catalog(_read_raw_table(spark, args, "product_catalog"), path)


def catalog_store(spark: SparkSession, args: Namespace) -> None:
    """Run the initial load of the catalog table from the raw catalog."""
    catalog.store_catalog(
        _read_raw_table(spark, args, "product_catalog"), _create_warehouse(spark, args)
    )


def catalog_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert listing files from the landing directory into the catalog table."""
    catalog.apply_delivery(args.landing, _create_warehouse(spark, args))


def catalog_attributes(spark: SparkSession, args: Namespace) -> None:
    """Parse the catalog's JSON columns into a product attributes table."""
    save_attributes(
        _read_raw_table(spark, args, "product_catalog"), _create_warehouse(spark, args)
    )


def stores_export(spark: SparkSession, args: Namespace) -> None:
    """Export the store transactions that have a user as CSV."""
    path = _create_warehouse(spark, args).path("exports", "transactions.csv")
    stores.export_csv(_read_raw_table(spark, args, "store_transactions"), path)


def stores_export_sorted(spark: SparkSession, args: Namespace) -> None:
    """Export the store transactions sorted by date, store and amount."""
    path = _create_warehouse(spark, args).path("exports", "sorted_transactions.parquet")
    stores.export_sorted(_read_raw_table(spark, args, "store_transactions"), path)


def stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append incoming enrolment files to a bronze table."""
    stream_df = _read_feed(spark, args, "enrolment_activity")
    run_stream(
        append_bronze_enrolments(stream_df, _create_warehouse(spark, args)), args.every
    )


def stream_completion(spark: SparkSession, args: Namespace) -> None:
    """Update completion metrics per course from incoming enrolment files."""
    stream_df = _read_feed(spark, args, "enrolment_activity")
    courses_df = _read_raw_table(spark, args, "courses")
    run_stream(
        track_course_completion(stream_df, courses_df, _create_warehouse(spark, args)),
        args.every,
    )


def stream_daily_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update daily revenue per region from incoming order item files."""
    stream_df = _read_feed(spark, args, "shop_order_items")
    orders_df = _read_raw_table(spark, args, "shop_orders")
    if args.new_orders:
        index_orders(orders_df, _create_warehouse(spark, args))
    run_stream(
        track_daily_revenue(stream_df, orders_df, _create_warehouse(spark, args)),
        args.every,
    )


def stream_gap_risk(spark: SparkSession, args: Namespace) -> None:
    """Update each customer's mean time between orders from incoming order files."""
    stream_df = _read_feed(spark, args, "shop_orders")
    run_stream(track_gap_risk(stream_df, _create_warehouse(spark, args)), args.every)


def stream_store_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update revenue per store from incoming transaction files."""
    stream_df = _read_feed(spark, args, "store_transactions")
    run_stream(
        track_store_revenue(stream_df, _create_warehouse(spark, args)), args.every
    )


def csv_profile(spark: SparkSession, args: Namespace) -> None:
    """Infer the schema of a directory of CSV files and count missing values per column."""
    _save_or_show(profile(read_csv_inferred(spark, args.landing)), args.save)


def csv_load(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV file or directory into a table using schema inference, and show its columns."""
    warehouse = _create_warehouse(spark, args)
    load_inferred(args.landing, warehouse, args.table)
    _show_rows(describe_inferred(warehouse.table("inferred", args.table).read()))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query directly on raw tables. `query --help` lists the queries and their arguments."""
    _save_or_show(
        QUERIES[args.name](
            spark, args.raw, **parse_query_arguments(args.name, args.arg)
        ),
        args.save,
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parameter(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to the raw string."""
    name, value = _setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of the queries below"},
    "statement": {"help": "Spark SQL, with :NAME where a parameter goes"},
    "--raw": {
        "required": True,
        "help": "folder of raw tables, as NAME.csv or NAME.parquet",
    },
    "--exports": {
        "help": "folder of raw course tables; only the bronze stage needs it"
    },
    "--landing": {"required": True, "help": "folder in which the files arrive"},
    "--out": {"required": True, "help": "folder of the stored tables"},
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to this new Parquet folder",
    },
    "--as-of": {
        **_DATE_OPTIONS,
        "help": "day from which twelve months are counted back (default: today)",
    },
    "--start": {**_DATE_OPTIONS, "required": True, "help": "first day"},
    "--end": {**_DATE_OPTIONS, "required": True, "help": "last day"},
    "--checked-at": {
        "type": datetime.fromisoformat,
        "help": "time of the check (default: now)",
    },
    "--stages": {"nargs": "+", "choices": courses.STAGES, "default": courses.STAGES},
    "--strict": {
        "action": "store_true",
        "help": "stop if a value cannot take its silver type",
    },
    "--param": {
        "type": _parameter,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--arg": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--number": {
        "type": int,
        "required": True,
        "help": "number of the delivery, counting up",
    },
    "--table": {"required": True, "help": "name under which the rows are stored"},
    "--new-orders": {
        "action": "store_true",
        "help": "the orders changed since the last start",
    },
    "--conf": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "SPARK_KEY=VALUE",
    },
    "--feed-format": {"choices": ("csv", "parquet"), "default": "csv"},
    "--files-per-batch": {
        "type": int,
        "help": "most files in one batch (default: all new ones)",
    },
    "--every": {
        "help": "keep running with this interval, such as '5 minutes' (default: catch up)"
    },
}

_FEED_ARGUMENTS = (
    "--landing",
    "--out",
    "--feed-format",
    "--files-per-batch",
    "--every",
)

_COMMANDS = {
    shop_run: ("--raw", "--out", "--as-of"),
    shop_clean: ("--raw", "--out"),
    shop_load: ("--out",),
    shop_import: ("--raw", "--out"),
    shop_deliver: ("--raw", "--out", "--number"),
    shop_analyse: ("--out", "--as-of"),
    shop_quality: ("--raw", "--out"),
    shop_quarantine: ("--raw", "--out", "--checked-at"),
    shop_period: ("--out", "--start", "--end"),
    shop_sql: ("statement", "--out", "--param", "--save"),
    courses_refresh: ("--exports", "--out", "--stages", "--strict"),
    courses_merge: ("--raw", "--out", "--strict"),
    courses_audit: ("--out",),
    courses_sql: ("statement", "--out", "--param", "--save"),
    catalog_export: ("--raw", "--out"),
    catalog_store: ("--raw", "--out"),
    catalog_upsert: ("--landing", "--out"),
    catalog_attributes: ("--raw", "--out"),
    stores_export: ("--raw", "--out"),
    stores_export_sorted: ("--raw", "--out"),
    stream_bronze: _FEED_ARGUMENTS,
    stream_completion: ("--raw", *_FEED_ARGUMENTS),
    stream_daily_revenue: ("--raw", "--new-orders", *_FEED_ARGUMENTS),
    stream_gap_risk: _FEED_ARGUMENTS,
    stream_store_revenue: _FEED_ARGUMENTS,
    csv_profile: ("--landing", "--save"),
    csv_load: ("--landing", "--out", "--table"),
    query: ("name", "--raw", "--arg", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using each handler's name and docstring for its subcommand."""
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument("--conf", **_ARGUMENTS["--conf"])
    parser.add_argument("--table-format", choices=("parquet", "orc"), default="parquet")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if handler is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master, dict(args.conf)), args)
    except (TallyworksError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.out, args.table_format)


def _read_raw_table(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    """Read a raw table and save its ingestion errors under `faults/NAME`."""
    raw_folder = RawFolder(spark, args.raw)
    df = raw_folder.read(table_name)
    _create_warehouse(spark, args).replace_all(
        f"faults/{table_name}", raw_folder.faults()
    )
    return df


def _read_feed(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    return read_feed(
        spark, args.landing, table_name, args.feed_format, args.files_per_batch
    )


def _save_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(SHOWN_ROWS, truncate=False)
        print(
            f"At most {SHOWN_ROWS} rows are shown; --save PATH writes the whole result."
        )


def _show_rows(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=False)


def _format_query_list() -> str:
    lines = ["queries:"]
    for name, query_fn in QUERIES.items():
        lines.append(f"  {name:33}{inspect.getdoc(query_fn).splitlines()[0]}")
        lines += [
            f"{'':37}--arg {key}={spec.usage}"
            for key, spec in get_query_arguments(name).items()
        ]
    return "\n".join(lines)
