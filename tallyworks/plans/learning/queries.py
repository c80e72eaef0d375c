"""Course queries that run directly on a directory of raw tables.

Queries named after a table or pipeline run write to a temporary warehouse; use `jobs` to keep the
output. Individual reports write no tables and join only the dimensions they need.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.learning import audit, dropout, gold, jobs, reports, silver
from tallyworks.plans.learning.bronze import (
    BRONZE_TABLES,
    COURSES,
    ENROLMENTS,
    INSTRUCTORS,
    LEARNERS,
)
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.raw import read_raw
from tallyworks.sources.tables import Warehouse

PREDICTION_DAY = date(2024, 10, 1)

# Courses with both a high dropout rate and a low assessment pass rate.
STRUGGLING_COURSES = """
    SELECT c.course_id, c.course_title, c.total_enrolled, c.dropout_rate_pct, a.pass_rate_pct
    FROM gold_course_completion AS c
    JOIN gold_assessment_performance AS a USING (course_id)
    WHERE c.total_enrolled >= :min_enrolled
      AND c.dropout_rate_pct >= :min_dropout_pct
      AND a.pass_rate_pct < :below_pass_pct
"""
STRUGGLING_THRESHOLDS = {
    "min_enrolled": 10,
    "min_dropout_pct": 20,
    "below_pass_pct": 70,
}


def learning_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages and return the row count of each bronze, silver and gold table."""
    row_counts = jobs.refresh(data_dir, Warehouse.temporary(spark, "courses"))
    rows = [
        (layer, name, row_count)
        for layer in ("bronze", "silver", "gold")
        for name, row_count in row_counts[layer].items()
    ]
    return create_literal_df(
        spark, rows, "layer string, table_name string, row_count bigint"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three bronze tables and return the enrolments table."""
    lake = Warehouse.temporary(spark, "courses")
    jobs.ingest_bronze(data_dir, lake)
    return lake.table("bronze", ENROLMENTS).read()


def silver_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, build silver from it, and return the stored silver table."""
    lake = Warehouse.temporary(spark, "courses")
    jobs.refresh(data_dir, lake, ["bronze", "silver"])
    return jobs.get_silver_table(lake).read()


def gold_course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of completion and dropout rates per course."""
    return _build_gold_table(spark, data_dir, gold.COMPLETION)


def gold_learner_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of open enrolments classified by days of inactivity."""
    return _build_gold_table(spark, data_dir, gold.ENGAGEMENT)


def gold_instructor_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of instructors ranked by mean course completion rate."""
    return _build_gold_table(spark, data_dir, gold.EFFECTIVENESS)


def gold_assessment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of scores and pass rates per course."""
    return _build_gold_table(spark, data_dir, gold.ASSESSMENT)


def gold_dropout_reenrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table of each learner's latest outcome per course."""
    return _build_gold_table(spark, data_dir, gold.REENROLMENT)


def learning_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all ten reports from stored tables and return their row counts."""
    lake = _build_lake_with_silver(spark, data_dir)
    row_counts = jobs.refresh(None, lake, ["gold", "reports"])["reports"]
    return create_literal_df(
        spark,
        [
            (number, name, row_counts[name])
            for number, name in enumerate(reports.REPORTS, 1)
        ],
        "report_no int, report_name string, row_count bigint",
    )


def sql_over_layers(
    spark: SparkSession,
    data_dir: str,
    statement: str = STRUGGLING_COURSES,
    parameters: Mapping[str, object] = STRUGGLING_THRESHOLDS,
) -> DataFrame:
    """Build silver and gold and run a SQL statement on them (default: find struggling courses)."""
    lake = _build_lake_with_silver(spark, data_dir)
    jobs.build_gold(lake)
    return jobs.run_sql(lake, statement, parameters)


def learning_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and missing values before and after cleaning."""
    tables = (
        read_raw(spark, data_dir, name) for name in (ENROLMENTS, COURSES, INSTRUCTORS)
    )
    return audit.audit_load(*tables)


def learning_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cannot be cast to their silver type and would fail a strict load."""
    tables = {name: read_raw(spark, data_dir, name) for name in BRONZE_TABLES}
    return audit.unreadable_values(tables)


def learning_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for status, engagement, re-enrolment and outcome."""
    enrolments = _build_enrolments(spark, data_dir)
    return audit.count_labels(
        enrolments,
        gold.get_open_enrolments(enrolments),
        gold.get_latest_outcomes(enrolments),
    )


def course_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses sorted by completion rate."""
    enrolments = _build_enrolments(spark, data_dir, COURSES)
    return reports.course_completion_report(gold.course_completion(enrolments))


def repeat_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learners who enrolled in the same course more than once."""
    return reports.repeat_enrolments(
        _build_enrolments(spark, data_dir, LEARNERS, COURSES)
    )


def course_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank course titles by completion rate within their category."""
    return reports.course_rank_in_category(_build_enrolments(spark, data_dir, COURSES))


def latest_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's latest enrolment per course."""
    return reports.latest_enrolments(
        _build_enrolments(spark, data_dir, LEARNERS, COURSES)
    )


def assessment_difficulty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses sorted by pass rate, with bottlenecks flagged."""
    enrolments = _build_enrolments(spark, data_dir, COURSES)
    return reports.assessment_difficulty_report(gold.assessment_performance(enrolments))


def disengaged_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open enrolments that have been inactive for more than 30 days."""
    enrolments = _build_enrolments(spark, data_dir, LEARNERS, COURSES)
    return reports.disengaged_learners(gold.learner_engagement(enrolments))


def top_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five instructors with the highest mean completion rate."""
    enrolments = _build_enrolments(spark, data_dir, COURSES)
    return reports.top_instructors(gold.instructor_effectiveness(enrolments))


def category_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completion metrics per course category."""
    enrolments = _build_enrolments(spark, data_dir, COURSES)
    return reports.category_completion(gold.course_completion(enrolments))


def reenrolment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of re-enrolments and first attempts."""
    latest_df = gold.get_latest_outcomes(
        _build_enrolments(spark, data_dir), "assessment_score", "progress_pct"
    )
    return reports.reenrolment_outcomes(latest_df)


def city_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate learners, enrolments and completion rate per city."""
    return reports.city_completion(_build_enrolments(spark, data_dir, LEARNERS))


def dropout_prediction(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> DataFrame:
    """Predict the dropout probability of each new enrolment."""
    return dropout.dropout_prediction(
        _build_enrolments(spark, data_dir, LEARNERS, COURSES), as_of
    )


def _build_enrolments(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    """Build silver enrolments, joining only the dimension tables named in `details`."""
    read_table = partial(read_raw, spark, data_dir)
    df = silver.with_duration(silver.clean_enrolments(read_table(ENROLMENTS)))
    if LEARNERS in details:
        df = silver.with_learner(df, read_table(LEARNERS))
    if COURSES in details:
        df = silver.with_course(df, read_table(COURSES), read_table(INSTRUCTORS))
    return df


def _build_lake_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    lake = Warehouse.temporary(spark, "courses")
    jobs.get_silver_table(lake).replace(
        _build_enrolments(spark, data_dir, LEARNERS, COURSES)
    )
    return lake


def _build_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = _build_lake_with_silver(spark, data_dir)
    jobs.build_gold(lake, [name])
    return lake.table("gold", name).read()
