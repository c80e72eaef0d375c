"""Data quality checks for the course data, before and after cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import DataQualityError
from tallyworks.operators import quality
from tallyworks.operators.cleaning import empty_text_to_null
from tallyworks.plans.learning.silver import SILVER_TYPES, fill_instructor_names


def audit_load(
    enrolments: DataFrame, courses: DataFrame, instructors: DataFrame
) -> DataFrame:
    """Return six duplicate and null metrics, before and after cleaning, as `check_name` and `n`."""
    counts_by_id = (
        empty_text_to_null(enrolments)
        .groupBy("enrolment_id")
        .agg(F.count("*").alias("rows"), F.count("assessment_score").alias("scored"))
    )
    null_name_count = F.count_if(F.col("instructor_name").isNull())
    checks = [
        quality.named_counts(
            counts_by_id,
            duplicate_enrolment_ids=F.count_if(F.col("rows") > 1),
            null_assessment_scores=F.sum(F.col("rows") - F.col("scored")),
            rows_before_dedup=F.sum("rows"),
            rows_after_dedup=F.count("*"),
        ),
        quality.named_counts(
            empty_text_to_null(courses), blank_instructor_names=null_name_count
        ),
        quality.named_counts(
            fill_instructor_names(courses, instructors),
            instructor_names_still_blank=null_name_count,
        ),
    ]
    return quality.union_all(checks).withColumnRenamed("n_rows", "n")


def unreadable_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw or bronze values that would be cast to null in silver, with their counts."""
    return quality.union_all(
        quality.unreadable_values(df, SILVER_TYPES[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def require_parseable(tables: Mapping[str, DataFrame]) -> None:
    """Raise `DataQualityError` if any value fails its silver cast, reporting the most frequent."""
    top_failure = unreadable_values(tables).orderBy(F.desc("n_rows")).first()
    if top_failure:
        raise DataQualityError(
            f"{top_failure.table_name}.{top_failure.column_name} holds unreadable values, "
            f"such as {top_failure.raw_value!r} on {top_failure.n_rows} row(s)"
        )


def count_labels(
    silver: DataFrame, engagement: DataFrame, reenrolment: DataFrame
) -> DataFrame:
    """Return value counts for status, engagement status, re-enrolment flag and outcome."""
    return quality.union_all(
        [
            quality.value_counts(silver, "status"),
            quality.value_counts(engagement, "engagement_status"),
            quality.value_counts(reenrolment, "is_reenrolment", "learner_outcome"),
        ]
    ).orderBy("column_name", F.desc("n_rows"), "label")
