"""The ten course reports. Each reads one silver or gold table and is sorted for presentation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arithmetic import mean, percentage
from tallyworks.operators.ordered import with_low_cardinality_rank
from tallyworks.plans.learning import gold
from tallyworks.plans.learning.silver import SILVER


def course_completion_report(completion: DataFrame) -> DataFrame:
    """Return courses sorted by completion rate, highest first."""
    return completion.select(
        "course_title",
        "category",
        "difficulty_level",
        "instructor_name",
        "total_enrolled",
        "total_completed",
        "completion_rate_pct",
        "dropout_rate_pct",
        "completion_flag",
    ).orderBy(F.desc("completion_rate_pct"), "course_id")


def repeat_enrolments(silver: DataFrame) -> DataFrame:
    """Return learners with multiple enrolments in the same course, highest count first."""
    return (
        silver.groupBy("learner_id", "learner_name", "course_id", "course_title")
        .agg(
            F.count("*").alias("enrolment_count"),
            F.max("attempts").alias("max_attempts"),
        )
        .filter(F.col("enrolment_count") > 1)
        .orderBy(F.desc("enrolment_count"), "learner_id", "course_id")
    )


def course_rank_in_category(silver: DataFrame) -> DataFrame:
    """Rank (instructor, course title) pairs by completion rate within their category."""
    title_stats = silver.groupBy("instructor_name", "category", "course_title").agg(
        F.count("*").alias("total_enrolled"),
        percentage(F.count_if(gold.is_completed()), F.count("*")).alias(
            "course_completion_rate"
        ),
    )
    ranked_df = with_low_cardinality_rank(
        title_stats, "course_completion_rate", "rank_in_category", ["category"]
    )
    return ranked_df.orderBy(
        "category", "rank_in_category", "course_title", "instructor_name"
    )


def latest_enrolments(silver: DataFrame) -> DataFrame:
    """Return each learner's latest enrolment per course, sorted by attempts descending."""
    enrolment_type = F.when(gold.is_reenrolment(), "Re-enrolment").otherwise(
        "First Attempt"
    )
    latest_df = gold.get_latest_outcomes(
        silver,
        "enrolment_id",
        "learner_id",
        "learner_name",
        "course_id",
        "course_title",
        "enrol_date",
        "status",
        "progress_pct",
        "attempts",
        "assessment_score",
    )
    return (
        latest_df.withColumn("enrolment_type", enrolment_type)
        .drop("is_reenrolment", "learner_outcome")
        .orderBy(F.desc("attempts"), "enrolment_id")
    )


def assessment_difficulty_report(assessment: DataFrame) -> DataFrame:
    """Return courses by ascending pass rate, formatting the bottleneck label with an em dash."""
    return assessment.select(
        "course_title",
        "category",
        "difficulty_level",
        "total_assessed",
        "avg_score",
        "pass_rate_pct",
        "avg_attempts",
        F.replace("difficulty_flag", F.lit(" - "), F.lit(" — ")).alias(
            "difficulty_flag"
        ),
    ).orderBy("pass_rate_pct", "course_id")


def disengaged_learners(engagement: DataFrame) -> DataFrame:
    """Return disengaged open enrolments, including never-active ones, longest inactive first."""
    return (
        engagement.filter(F.col("engagement_status") == "Disengaged")
        .orderBy(F.desc("days_since_activity"), "learner_id", "course_id", "enrol_date")
        .drop("course_id", "status", "enrol_date")
    )


def top_instructors(effectiveness: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` instructors by rank, breaking ties by id and name."""
    return (
        effectiveness.orderBy("rank_by_completion", "instructor_id", "instructor_name")
        .limit(count)
        .select(
            "rank_by_completion",
            "instructor_name",
            "total_courses",
            "total_learners",
            "avg_completion_rate_pct",
            "avg_assessment_score",
            "avg_feedback_rating",
            "performance_tier",
        )
    )


def category_completion(completion: DataFrame) -> DataFrame:
    """Return the enrolment-weighted completion rate per category, most enrolments first."""
    total_enrolled = F.sum("total_enrolled")
    total_completed = F.sum("total_completed")
    return (
        completion.groupBy("category")
        .agg(
            F.count("course_id").alias("total_courses"),
            total_enrolled.alias("total_enrolled"),
            total_completed.alias("total_completed"),
            percentage(total_completed, total_enrolled).alias(
                "overall_completion_rate_pct"
            ),
            F.sum("total_dropped").alias("total_dropped"),
        )
        .orderBy(F.desc("total_enrolled"), "category")
    )


def reenrolment_outcomes(reenrolment: DataFrame) -> DataFrame:
    """Aggregate outcomes, scores and progress, listing re-enrolments before first attempts."""
    return (
        reenrolment.groupBy("is_reenrolment", "learner_outcome")
        .agg(
            F.count("*").alias("learner_count"),
            mean("assessment_score").cast(gold.SCORE_TYPE).alias("avg_score"),
            mean("progress_pct").cast("double").alias("avg_progress"),
        )
        .orderBy(F.desc("is_reenrolment"), F.desc("learner_count"), "learner_outcome")
    )


def city_completion(silver: DataFrame) -> DataFrame:
    """Aggregate learners, enrolments and completion rate per city, most learners first."""
    return (
        silver.groupBy("city")
        .agg(
            F.count_distinct("learner_id").alias("total_learners"),
            F.count("*").alias("total_enrolments"),
            percentage(F.count_if(gold.is_completed()), F.count("*")).alias(
                "completion_rate_pct"
            ),
        )
        .orderBy(F.desc("total_learners"), "city")
    )


# Report name -> (report function, source table). Entry order determines the report numbers.
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "course_completion_report": (course_completion_report, gold.COMPLETION),
    "repeat_enrolments": (repeat_enrolments, SILVER),
    "course_rank_in_category": (course_rank_in_category, SILVER),
    "latest_enrolments": (latest_enrolments, SILVER),
    "assessment_difficulty_report": (assessment_difficulty_report, gold.ASSESSMENT),
    "disengaged_learners": (disengaged_learners, gold.ENGAGEMENT),
    "top_instructors": (top_instructors, gold.EFFECTIVENESS),
    "category_completion": (category_completion, gold.COMPLETION),
    "reenrolment_outcomes": (reenrolment_outcomes, gold.REENROLMENT),
    "city_completion": (city_completion, SILVER),
}
