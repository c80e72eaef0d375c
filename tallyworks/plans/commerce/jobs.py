"""Shop batch jobs. Each overwrites its previous output, so an interrupted job can be rerun.

In the output folder, `cleaned/` holds CSV files, `tables/` the typed tables, `quality/` the data
quality findings, `validated/` the accepted and quarantined items, and `analyses/` and `period/`
the results.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import MissingTableError
from tallyworks.operators.cleaning import find_orphans, split_orphans
from tallyworks.plans.commerce import (
    baskets,
    customers,
    deliveries,
    gaps,
    periods,
    products,
    quality,
    trends,
)
from tallyworks.plans.commerce.shop import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    RawShop,
    Shop,
)
from tallyworks.plans.commerce.storage import (
    CLEANED_SCHEMAS,
    loaded_tables,
    require_unique_key,
    store_tables,
    stored_table,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.scratch import cached, materialize, release
from tallyworks.sources.tables import Warehouse, is_complete, register_views

CSV_COMPRESSION_CONF_KEY = "spark.tallyworks.cleanedFiles.compression"


def get_analyses(as_of: date) -> dict[str, Callable[[Shop], DataFrame]]:
    """Return the sixteen analyses of a full run, keyed by name and in their numbered order."""
    return {
        "revenue_by_category": products.revenue_by_category,
        "top_customers": customers.top_customers,
        "monthly_order_counts": partial(trends.monthly_order_counts, as_of=as_of),
        "customers_never_delivered": customers.customers_never_delivered,
        "net_returned_products": products.net_returned_products,
        "return_rate_by_category": products.return_rate_by_category,
        "regional_running_revenue": trends.regional_running_revenue,
        "product_rank_in_category": products.product_rank_in_category,
        "order_gap_risk": gaps.order_gap_risk,
        "monthly_spend_segments": customers.monthly_spend_segments,
        "customer_value_quartiles": customers.customer_value_quartiles,
        "revenue_year_over_year": trends.revenue_year_over_year,
        "category_shift": customers.category_shift,
        "revenue_concentration": customers.revenue_concentration,
        "cohort_retention": customers.cohort_retention,
        "products_bought_together": baskets.products_bought_together,
    }


def run_pipeline(raw_dir: str, warehouse: Warehouse, as_of: date) -> dict[str, int]:
    """Clean the raw files, load the typed tables, save all analyses and return their row counts."""
    write_cleaned_files(RawShop.in_folder(warehouse.spark, raw_dir), warehouse)
    load_tables(read_cleaned_files(warehouse), warehouse)
    return save_analyses(warehouse, as_of)


def write_cleaned_files(raw: RawShop, warehouse: Warehouse) -> dict[str, int]:
    """Write the cleaned tables as CSV, and save the data quality findings and rejected records.

    The files are gzipped unless `CSV_COMPRESSION_CONF_KEY` is set to another codec or `none`.
    """
    write = partial(
        write_csv,
        compression=warehouse.spark.conf.get(CSV_COMPRESSION_CONF_KEY, "gzip"),
    )
    error_tables = raw.faults(TABLES)
    orphan_items, items = split_orphans(raw.lines, raw.orders, "order_id")
    findings = {**error_tables, **_build_quality_findings(raw, orphan_items)}
    cleaned = {name: items if name == ITEMS else raw.table(name) for name in TABLES}
    tasks = {
        name: partial(write, cleaned[name], _cleaned_path(warehouse, name))
        for name in TABLES
    }
    for name, df in findings.items():
        tasks[name] = partial(warehouse.table("quality", name).replace, df)
    return run_concurrently(warehouse.spark, tasks)


def read_cleaned_files(warehouse: Warehouse) -> Shop:
    """Return a `Shop` that reads the output of `write_cleaned_files` with the declared schemas."""

    def read_table(name: str) -> DataFrame:
        path = _cleaned_path(warehouse, name)
        if not is_complete(warehouse.spark, path):
            raise MissingTableError(f"no complete cleaned files at {path}")
        return read_csv(warehouse.spark, path, CLEANED_SCHEMAS[name], keep_empty=True)

    return Shop(read_table)


def load_tables(shop: Shop, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the typed tables. If any has a duplicate primary key, none is modified.

    Each table is read once into a staging table, where its key is validated.
    """

    def stage_and_validate(name: str) -> DataFrame:
        df = materialize(shop.table(name), "cleaned")
        require_unique_key(name, df)
        return df

    staged = run_concurrently(
        warehouse.spark, {name: partial(stage_and_validate, name) for name in TABLES}
    )
    if deliveries.waiting_items(warehouse).exists():
        deliveries.start_afresh(warehouse)
    row_counts = store_tables(Shop(staged.get), warehouse, TABLES)
    release(*staged.values())
    return row_counts


def save_analyses(warehouse: Warehouse, as_of: date) -> dict[str, int]:
    """Save the full result of every analysis of the loaded tables and return the row counts."""
    shop = loaded_tables(warehouse)
    shop.store_totals()

    def save(name: str, analysis: Callable[[Shop], DataFrame]) -> int:
        return warehouse.table("analyses", name).replace(analysis(shop))

    # Submit in reverse order so that the later analyses, which have the most stages, start first.
    tasks = {
        name: partial(save, name, analysis)
        for name, analysis in get_analyses(as_of).items()
    }
    row_counts = run_concurrently(warehouse.spark, dict(reversed(tasks.items())))
    return {name: row_counts[name] for name in tasks}


def save_period_report(warehouse: Warehouse, period: periods.Period) -> dict[str, int]:
    """Save the period-over-period comparison and the period's top products.

    Only the monthly partitions that cover the two periods are read.
    """
    combined = periods.Period(period.previous().start, period.end)
    results = {
        "comparison": periods.period_report(
            loaded_tables(warehouse, combined.months()), period
        ),
        "top_products": periods.period_top_products(
            loaded_tables(warehouse, period.months()), period
        ),
    }
    return warehouse.replace_all("period", results)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    parameters: Mapping[str, object] | Sequence | None = None,
) -> DataFrame:
    """Run Spark SQL on the loaded tables, binding `parameters` to `:name` or `?` markers."""
    register_views(
        warehouse.spark, {name: stored_table(warehouse, name) for name in TABLES}
    )
    return warehouse.spark.sql(statement, args=parameters)


def save_quality_report(raw: RawShop, warehouse: Warehouse) -> dict[str, int]:
    """Save the five data quality counts and the detailed findings."""
    error_tables = raw.faults(TABLES)
    orphan_items = find_orphans(raw.read(ITEMS), raw.read(ORDERS), "order_id")
    row_counts = warehouse.replace_all(
        "quality", {**error_tables, **_build_quality_findings(raw, orphan_items)}
    )
    summary = quality.quality_summary(
        raw, warehouse.table("quality", "orphan_items").read()
    )
    return {
        **row_counts,
        "summary": warehouse.table("quality", "summary").replace(summary),
    }


def quarantine_items(
    raw: RawShop, warehouse: Warehouse, checked_at: datetime
) -> dict[str, int]:
    """Split the raw items into accepted and quarantined tables, recording the failure reasons.

    Unparseable numbers are treated as missing. They are reported in a separate table, as are
    malformed records.
    """
    warehouse.replace_all("validated", raw.faults([PRODUCTS, ORDERS, ITEMS]))
    with cached(quality.validate_items(raw, checked_at)) as items:
        is_valid = F.col("reasons").isNull()
        return warehouse.replace_all(
            "validated",
            {
                "accepted": items.filter(is_valid).drop("reasons"),
                "quarantined": items.filter(~is_valid),
            },
        )


def _cleaned_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("cleaned", f"{name}.csv")


def _build_quality_findings(
    raw: RawShop, orphan_items: DataFrame
) -> dict[str, DataFrame]:
    return {
        "invalid_emails": quality.invalid_emails(raw.read(CUSTOMERS)),
        "orphan_items": orphan_items,
    }
