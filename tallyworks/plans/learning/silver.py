"""Silver layer: one typed row per enrolment, enriched with learner and course attributes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyworks.operators.cleaning import (
    fill_nulls_from_lookup,
    build_sort_key,
    convert_columns,
    empty_text_to_null,
    keep_first,
)
from tallyworks.plans.learning.bronze import COURSES, ENROLMENTS, INSTRUCTORS, LEARNERS
from tallyworks.sources.schemas import DATE, INT, RAW_SCHEMAS

SILVER = "silver_enrolments"

# Target types for the columns that are cast from strings in silver.
SILVER_TYPES = {
    ENROLMENTS: {
        "enrol_date": DATE,
        "expected_completion_date": DATE,
        "actual_completion_date": DATE,
        "progress_pct": INT,
        "last_activity_date": DATE,
        "assessment_score": DecimalType(5, 2),
        "attempts": INT,
        "feedback_rating": INT,
    },
    LEARNERS: {"registration_date": DATE},
    COURSES: {"duration_hours": INT, "price_inr": DecimalType(10, 2)},
}

ENROLMENT_COLUMNS = tuple(RAW_SCHEMAS[ENROLMENTS].names)
LEARNER_DIMENSION_COLUMNS = (
    "learner_name",
    "email",
    "city",
    "subscription_type",
    "registration_date",
)
COURSE_DIMENSION_COLUMNS = tuple(RAW_SCHEMAS[COURSES].names[1:])

# Keep the row with the earliest `enrol_date` per id, with nulls sorted first.
_DEDUP_SPEC = {"keys": ["enrolment_id"], "order": ["enrol_date"]}


@dataclass(frozen=True)
class Details:
    """Raw or bronze dimension tables used to enrich enrolments."""

    learners: DataFrame
    courses: DataFrame
    instructors: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "Details":
        return cls(read_table(LEARNERS), read_table(COURSES), read_table(INSTRUCTORS))


def build_silver_enrolments(enrolments: DataFrame, dimensions: Details) -> DataFrame:
    """Build the silver table from raw or bronze enrolments."""
    return enrich_enrolments(clean_enrolments(enrolments), dimensions)


def clean_enrolments(enrolments: DataFrame) -> DataFrame:
    """Cast enrolments to their silver types and deduplicate by id."""
    return deduplicate_by_id(cast_to_silver_types(enrolments, ENROLMENTS))


def deduplicate_by_id(typed_enrolments: DataFrame) -> DataFrame:
    """Keep the first row per `enrolment_id`, ordered by `enrol_date` with nulls first."""
    return keep_first(typed_enrolments, **_DEDUP_SPEC)


def enrich_enrolments(cleaned_df: DataFrame, dimensions: Details) -> DataFrame:
    """Add duration, learner and course columns to the output of `clean_enrolments`."""
    enrolments = with_learner(with_duration(cleaned_df), dimensions.learners)
    return with_course(enrolments, dimensions.courses, dimensions.instructors)


def with_duration(enrolments: DataFrame) -> DataFrame:
    """Add the days from enrolment to completion, or null if either date is missing."""
    days = F.datediff("actual_completion_date", "enrol_date")
    return enrolments.withColumn("learning_duration_days", days)


def with_learner(enrolments: DataFrame, learners: DataFrame) -> DataFrame:
    """Left join learner attributes, keeping enrolments with no matching learner."""
    joined_df = enrolments.join(
        cast_to_silver_types(learners, LEARNERS), "learner_id", "left"
    )
    return joined_df.select(*enrolments.columns, *LEARNER_DIMENSION_COLUMNS)


def with_course(
    enrolments: DataFrame, courses: DataFrame, instructors: DataFrame
) -> DataFrame:
    """Left join course attributes, keeping enrolments with no matching course."""
    joined_df = enrolments.join(
        fill_instructor_names(courses, instructors), "course_id", "left"
    )
    return joined_df.select(*enrolments.columns, *COURSE_DIMENSION_COLUMNS)


def fill_instructor_names(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Cast courses to their silver types and fill missing instructor names from the lookup."""
    lookup = empty_text_to_null(instructors)
    return fill_nulls_from_lookup(
        cast_to_silver_types(courses, COURSES),
        "instructor_name",
        lookup,
        key="instructor_id",
        value="name_lookup",
    )


def cast_to_silver_types(df: DataFrame, table_name: str) -> DataFrame:
    """Select the schema columns of a raw or bronze table and cast them to their silver types."""
    normalized_df = empty_text_to_null(df.select(RAW_SCHEMAS[table_name].names))
    return convert_columns(normalized_df, SILVER_TYPES[table_name])


def find_upserts(batch_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Return the rows of a raw batch that have a new id or sort before its existing rows.

    Rows are compared in deduplication order. `replaced` holds the first existing row as a struct,
    or null for a new id. `existing_df` is first filtered to the batch's ids, so for a small batch
    it is scanned but not shuffled.
    """
    typed_df = cast_to_silver_types(batch_df, ENROLMENTS)
    sort_key = build_sort_key(typed_df, **_DEDUP_SPEC)
    matched_df = typed_df.limit(0)
    if existing_df is not None:
        matched_df = join_on_enrolment_id(
            existing_df, typed_df.select("enrolment_id").distinct(), "left_semi"
        )
    source_df = typed_df.select("enrolment_id", sort_key.alias("arrived"))
    target_df = matched_df.select("enrolment_id", sort_key.alias("replaced"))
    candidates = (
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy("enrolment_id")
        .agg(F.min("arrived").alias("arrived"), F.min("replaced").alias("replaced"))
    )
    should_upsert = F.col("replaced").isNull() | (F.col("arrived") < F.col("replaced"))
    return (
        candidates.filter(should_upsert)
        .select("enrolment_id", "arrived.*", "replaced")
        .select(*ENROLMENT_COLUMNS, "replaced")
    )


def join_on_enrolment_id(
    left_df: DataFrame, right_df: DataFrame, how: str
) -> DataFrame:
    """Join on `enrolment_id` with null-safe equality, since null ids count as one enrolment."""
    right_df = right_df.withColumnRenamed("enrolment_id", "other_id")
    join_condition = F.col("enrolment_id").eqNullSafe(F.col("other_id"))
    return left_df.join(right_df, join_condition, how).drop("other_id")
