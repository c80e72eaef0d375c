"""Pipeline stages from raw course exports to saved reports.

Each stage reads only persisted upstream output and overwrites its own, so stages can run
independently and an interrupted run is safe to retry. The output directory contains
`bronze/`, `lookup/`, `rejected/`, `silver/`, `gold/`, `reports/` and `audit/`.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import ConfigurationError
from tallyworks.operators.cleaning import empty_text_to_null
from tallyworks.operators.keys import split_by_keys
from tallyworks.plans.learning import audit, silver
from tallyworks.plans.learning.bronze import (
    BRONZE_TABLES,
    COURSES,
    ENROLMENTS,
    INSTRUCTORS,
    LEARNERS,
    to_bronze,
)
from tallyworks.plans.learning.gold import ENGAGEMENT, GOLD_TABLES, REENROLMENT
from tallyworks.plans.learning.reports import REPORTS
from tallyworks.plans.learning.silver import SILVER, Details
from tallyworks.session import run_concurrently
from tallyworks.sources.partitioned import SMALL_PARTITION_COUNT, KeyedTable
from tallyworks.sources.raw import RawFolder
from tallyworks.sources.schemas import text_schema
from tallyworks.sources.tables import Warehouse, register_views

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "reports")

# Stored on each merged row so that merge actions can be reported without a full-table join.
_MERGE_METADATA_SCHEMA = text_schema("merge_id", "merge_action")


@dataclass(frozen=True)
class SilverLoadResult:
    """Metrics from building the silver table."""

    rows_before: int
    rows_after: int
    instructor_names_still_blank: int


def refresh(
    raw_dir: str | None,
    lake: Warehouse,
    stages: Iterable[str] = STAGES,
    strict: bool = False,
) -> dict[str, dict[str, int]]:
    """Run the given stages in pipeline order and return row counts by stage and table.

    Only the bronze stage reads `raw_dir`.
    """
    selected = set(stages)
    if not selected <= set(STAGES):
        raise ConfigurationError(
            f"the stages are {STAGES}, not {sorted(selected - set(STAGES))}"
        )
    if "bronze" in selected and raw_dir is None:
        raise ConfigurationError("the bronze stage needs the folder of raw files")
    stage_runners = {
        "bronze": lambda: load_raw(raw_dir, lake),
        "silver": lambda: {SILVER: build_silver(lake, strict).rows_after},
        "gold": lambda: build_gold(lake),
        "reports": lambda: save_reports(lake),
    }
    return {stage: stage_runners[stage]() for stage in STAGES if stage in selected}


def load_raw(raw_dir: str, lake: Warehouse) -> dict[str, int]:
    """Ingest the bronze tables and the instructor name lookup that downstream stages need."""
    return _ingest(raw_dir, lake, [*BRONZE_TABLES, INSTRUCTORS])


def ingest_bronze(
    raw_dir: str, lake: Warehouse, ingested_at: datetime | None = None
) -> dict[str, int]:
    """Overwrite the three bronze tables with the raw exports and return their row counts.

    Records with the wrong number of fields are kept, with any extra fields in the last column.
    They are also counted in the log and written, with their raw text, to `rejected/NAME`.
    """
    return _ingest(raw_dir, lake, BRONZE_TABLES, ingested_at)


def build_silver(lake: Warehouse, strict: bool = False) -> SilverLoadResult:
    """Overwrite the silver table. If `strict`, fail on unparseable values before writing."""
    enrolments = lake.table("bronze", ENROLMENTS).read()
    dimensions = read_dimensions(lake)
    if strict:
        audit.require_parseable(
            {
                ENROLMENTS: enrolments,
                LEARNERS: dimensions.learners,
                COURSES: dimensions.courses,
            }
        )
    silver_df = silver.build_silver_enrolments(enrolments, dimensions)
    courses = silver.fill_instructor_names(dimensions.courses, dimensions.instructors)
    tasks = {
        "rows_after": partial(get_silver_table(lake).replace, silver_df),
        "rows_before": enrolments.count,
        "instructor_names_still_blank": courses.filter(
            F.col("instructor_name").isNull()
        ).count,
    }
    result = SilverLoadResult(**run_concurrently(lake.spark, tasks))
    log.info("%s", result)
    return result


def merge_delivery(
    batch_df: DataFrame,
    lake: Warehouse,
    dimensions: Details | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert a batch of raw enrolments into silver, with the same result as a full rebuild.

    Only partitions containing the batch's ids are read, and only changed partitions are
    rewritten. Inserted and updated rows are joined to `dimensions`, which defaults to the stored
    tables. The merge is idempotent, so an interrupted run is safe to retry. Returns the merged
    table with each row's `merge_action`.

    Bronze is not updated, so the exports for the next full refresh must include this batch.
    """
    if strict:
        audit.require_parseable({ENROLMENTS: batch_df})
    table = get_silver_table(lake)
    last_merge = lake.table("silver", "last_merge")
    ids = empty_text_to_null(batch_df.select("enrolment_id"))
    change_count = last_merge.replace(
        silver.find_upserts(batch_df, table.read_around(ids))
    )
    target_table = replace(table, notes=_MERGE_METADATA_SCHEMA)
    merge_id = uuid4().hex
    if change_count:
        _upsert_changes(
            target_table,
            last_merge.read(),
            dimensions or read_dimensions(lake),
            merge_id,
        )

    action = F.when(F.col("merge_id") == merge_id, F.col("merge_action")).otherwise(
        "unchanged"
    )
    return target_table.read().withColumn("merge_action", action).drop("merge_id")


def build_gold(lake: Warehouse, names: Iterable[str] = GOLD_TABLES) -> dict[str, int]:
    """Overwrite the given gold tables (default: all five) and return their row counts."""
    silver_df = get_silver_table(lake).read()

    def build_table(name: str) -> int:
        return lake.table("gold", name).replace(GOLD_TABLES[name](silver_df))

    return run_concurrently(
        lake.spark, {name: partial(build_table, name) for name in names}
    )


def save_reports(lake: Warehouse) -> dict[str, int]:
    """Save the full reports and return row counts, skipping any whose source table is missing."""
    tables = register_tables(lake)

    def save_report(name: str) -> int:
        build_report, source = REPORTS[name]
        return lake.table("reports", name).replace(build_report(tables[source]))

    tasks = {}
    for name, (_, source) in REPORTS.items():
        if source in tables:
            tasks[name] = partial(save_report, name)
        else:
            log.warning("skipping %s: table %s is missing", name, source)
    return run_concurrently(lake.spark, tasks)


def save_audit(lake: Warehouse) -> dict[str, int]:
    """Save data quality results for the stored bronze load and label counts for silver and gold.

    A sudden change between runs usually indicates a broken export.
    """
    bronze_dfs = {name: lake.table("bronze", name).read() for name in BRONZE_TABLES}
    instructors = lake.table("lookup", INSTRUCTORS).read()
    gold_dfs = [lake.table("gold", name).read() for name in (ENGAGEMENT, REENROLMENT)]
    audit_results = {
        "counts": audit.audit_load(
            bronze_dfs[ENROLMENTS], bronze_dfs[COURSES], instructors
        ),
        "unreadable_values": audit.unreadable_values(bronze_dfs),
        "labels": audit.count_labels(get_silver_table(lake).read(), *gold_dfs),
    }
    return lake.replace_all("audit", audit_results)


def run_sql(
    lake: Warehouse,
    statement: str,
    parameters: Mapping[str, object] | Sequence | None = None,
) -> DataFrame:
    """Run Spark SQL on the silver and gold tables, binding `:name` or `?` markers to values."""
    register_tables(lake)
    return lake.spark.sql(statement, args=parameters)


def register_tables(lake: Warehouse) -> dict[str, DataFrame]:
    """Register the existing silver and gold tables as SQL views of the same name."""
    gold_tables = {name: lake.table("gold", name) for name in GOLD_TABLES}
    return register_views(lake.spark, {SILVER: get_silver_table(lake), **gold_tables})


def get_silver_table(lake: Warehouse) -> KeyedTable:
    """Return a handle to the stored silver table."""
    return KeyedTable(
        lake, "silver", SILVER, key="enrolment_id", direct_parts=SMALL_PARTITION_COUNT
    )


def read_dimensions(lake: Warehouse) -> Details:
    """Read the learner, course and instructor dimensions from the latest bronze load."""
    return Details.read(
        lambda name: lake.table(
            "bronze" if name in BRONZE_TABLES else "lookup", name
        ).read()
    )


def _upsert_changes(
    table: KeyedTable, changes: DataFrame, dimensions: Details, merge_id: str
) -> None:
    is_insert = F.col("replaced").isNull()
    updated_ids = changes.filter(~is_insert).select("enrolment_id")
    action = F.when(is_insert, "inserted").otherwise("updated")
    tagged_df = changes.withColumns(
        {"merge_id": F.lit(merge_id), "merge_action": action}
    )
    incoming_df = silver.enrich_enrolments(tagged_df.drop("replaced"), dimensions)

    def apply_upserts(existing_df: DataFrame) -> DataFrame:
        _, unchanged_df = split_by_keys(existing_df, updated_ids)
        return unchanged_df.unionByName(incoming_df)

    table.update_around(changes, apply_upserts)


def _ingest(
    raw_dir: str,
    lake: Warehouse,
    names: Sequence[str],
    ingested_at: datetime | None = None,
) -> dict[str, int]:
    folder = RawFolder(lake.spark, raw_dir)

    def write(name: str, df: DataFrame) -> int:
        if name in BRONZE_TABLES:
            return lake.table("bronze", name).replace(to_bronze(df, ingested_at))
        return lake.table("lookup", name).replace(df)

    def ingest(name: str) -> int:
        return folder.store_as_delivered(
            name, partial(write, name), lake.table("rejected", name)
        )

    row_counts = run_concurrently(
        lake.spark, {name: partial(ingest, name) for name in names}
    )
    return {name: row_counts[name] for name in BRONZE_TABLES}
