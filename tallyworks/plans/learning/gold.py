"""Gold layer: five tables that show which courses, instructors and learners need attention.

Each depends only on silver. Null and unmatched ids are kept as groups so that totals include every
enrolment. Averages ignore nulls, and tiers are assigned from the rounded rates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arithmetic import mean, percentage, ratio
from tallyworks.operators.cleaning import keep_last
from tallyworks.operators.ordered import with_low_cardinality_rank

COMPLETION = "gold_course_completion"
ENGAGEMENT = "gold_learner_engagement"
EFFECTIVENESS = "gold_instructor_effectiveness"
ASSESSMENT = "gold_assessment_performance"
REENROLMENT = "gold_dropout_reenrolment"

SCORE_TYPE = "decimal(6,2)"
NEVER_ACTIVE_DAYS = 999

_COURSE_COLUMNS = (
    "course_id",
    "course_title",
    "category",
    "difficulty_level",
    "instructor_name",
)
_LEARNER_COURSE_COLUMNS = (
    "learner_id",
    "learner_name",
    "city",
    "subscription_type",
    "course_id",
    "course_title",
    "category",
)


def is_completed() -> Column:
    """Return whether the status is exactly `Completed`."""
    return F.col("status") == "Completed"


def is_dropped() -> Column:
    """Return whether the status is exactly `Dropped`."""
    return F.col("status") == "Dropped"


def is_reenrolment() -> Column:
    """Return whether `attempts` indicates a previous attempt at the course."""
    return F.col("attempts") >= 2


def completion_flag(
    rate: Column, high_from: int = 60, moderate_from: int = 40
) -> Column:
    """Map a course's completion rate to its tier."""
    return (
        F.when(rate >= high_from, "High Completion")
        .when(rate >= moderate_from, "Moderate")
        .otherwise("At Risk")
    )


def course_completion(silver: DataFrame) -> DataFrame:
    """Aggregate enrolments, completions and dropouts per course."""
    total_enrolled = F.col("total_enrolled")
    return (
        silver.groupBy(*_COURSE_COLUMNS)
        .agg(
            F.count("*").alias("total_enrolled"),
            F.count_if(is_completed()).alias("total_completed"),
            F.count_if(is_dropped()).alias("total_dropped"),
            mean("assessment_score").cast(SCORE_TYPE).alias("avg_assessment_score"),
            mean("learning_duration_days").cast("double").alias("avg_completion_days"),
        )
        .withColumn(
            "completion_rate_pct", percentage(F.col("total_completed"), total_enrolled)
        )
        .withColumn(
            "dropout_rate_pct", percentage(F.col("total_dropped"), total_enrolled)
        )
        .withColumn("completion_flag", completion_flag(F.col("completion_rate_pct")))
    )


def learner_engagement(silver: DataFrame) -> DataFrame:
    """Classify each open enrolment by its days of inactivity."""
    return get_open_enrolments(silver).select(
        *_LEARNER_COURSE_COLUMNS,
        "status",
        "progress_pct",
        "last_activity_date",
        "days_since_activity",
        "engagement_status",
        "enrol_date",
    )


def get_open_enrolments(
    silver: DataFrame, active_days: int = 7, at_risk_days: int = 30
) -> DataFrame:
    """The enrolments still under way, with `days_since_activity` and `engagement_status`.

    Days are counted up to the latest activity in the whole table rather than to today, so that
    the same data always gives the same grades.
    """
    latest_activity = silver.agg(F.max("last_activity_date")).scalar()
    inactive_days = F.coalesce(
        F.datediff(latest_activity, "last_activity_date"), F.lit(NEVER_ACTIVE_DAYS)
    )
    days = F.col("days_since_activity")
    engagement_status = F.when(days <= active_days, "Active").when(
        days <= at_risk_days, "At Risk"
    )
    return (
        silver.filter(F.col("status").isin("In Progress", "Not Started"))
        .withColumn("days_since_activity", inactive_days)
        .withColumn("engagement_status", engagement_status.otherwise("Disengaged"))
    )


def instructor_effectiveness(
    silver: DataFrame, top_from: int = 55, average_from: int = 40
) -> DataFrame:
    """Rank instructors by the unweighted mean completion rate of their courses."""
    rate = F.col("avg_completion_rate_pct")
    tier = F.when(rate >= top_from, "Top Performer").when(
        rate >= average_from, "Average"
    )
    instructors = (
        silver.groupBy("instructor_id", "instructor_name", "course_id")
        .agg(
            F.count("*").alias("enrolled"),
            ratio(F.count_if(is_completed()) * 100, F.count("*")).alias("rate"),
            mean("assessment_score", places=6).alias("score"),
            mean("feedback_rating", places=6).alias("feedback"),
        )
        .groupBy("instructor_id", "instructor_name")
        .agg(
            F.count("course_id").alias("total_courses"),
            F.sum("enrolled").alias("total_learners"),
            mean("rate").cast("double").alias("avg_completion_rate_pct"),
            mean("score").cast(SCORE_TYPE).alias("avg_assessment_score"),
            mean("feedback").cast("double").alias("avg_feedback_rating"),
        )
    )
    ranked_df = with_low_cardinality_rank(
        instructors, "avg_completion_rate_pct", "rank_by_completion"
    )
    return ranked_df.withColumn("performance_tier", tier.otherwise("Needs Review"))


def assessment_performance(
    silver: DataFrame,
    pass_mark: int = 60,
    moderate_from: int = 50,
    accessible_from: int = 70,
) -> DataFrame:
    """Aggregate scores and pass rates per course, excluding enrolments with a null score."""
    score = F.col("assessment_score")
    rate = F.col("pass_rate_pct")
    difficulty = (
        F.when(rate >= accessible_from, "Accessible")
        .when(rate >= moderate_from, "Moderate Difficulty")
        .otherwise("High Difficulty - Bottleneck")
    )
    return (
        silver.filter(score.isNotNull())
        .groupBy(*_COURSE_COLUMNS)
        .agg(
            F.count("*").alias("total_assessed"),
            mean("assessment_score").cast(SCORE_TYPE).alias("avg_score"),
            F.min(score).cast(SCORE_TYPE).alias("min_score"),
            F.max(score).cast(SCORE_TYPE).alias("max_score"),
            F.count_if(score >= pass_mark).alias("total_passed"),
            mean("attempts").cast("double").alias("avg_attempts"),
        )
        .withColumn(
            "pass_rate_pct", percentage(F.col("total_passed"), F.col("total_assessed"))
        )
        .withColumn("difficulty_flag", difficulty)
    )


def dropout_reenrolment(silver: DataFrame) -> DataFrame:
    """Return each learner's status and outcome per course, based on their latest enrolment."""
    base_columns = (
        *_LEARNER_COURSE_COLUMNS,
        "enrol_date",
        "status",
        "progress_pct",
        "attempts",
    )
    result_columns = ("assessment_score", "certificate_issued")
    return get_latest_outcomes(silver, *base_columns, *result_columns).select(
        *base_columns, "is_reenrolment", "learner_outcome", *result_columns
    )


def get_latest_outcomes(silver: DataFrame, *columns: str) -> DataFrame:
    """Return the latest enrolment per learner and course.

    The result contains `columns`, `is_reenrolment` and `learner_outcome`.
    """
    keys = ["learner_id", "course_id"]
    order_by = ["enrol_date", "enrolment_id"]
    required_columns = dict.fromkeys([*keys, *order_by, "status", "attempts", *columns])
    outcome = F.when(is_dropped(), "Dropped - At Risk").when(
        F.col("status").isin("Completed", "In Progress"), F.col("status")
    )
    return keep_last(silver.select(*required_columns), keys, order_by).select(
        *columns,
        F.when(is_reenrolment(), "Yes").otherwise("No").alias("is_reenrolment"),
        outcome.otherwise("Not Started").alias("learner_outcome"),
    )


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    COMPLETION: course_completion,
    ENGAGEMENT: learner_engagement,
    EFFECTIVENESS: instructor_effectiveness,
    ASSESSMENT: assessment_performance,
    REENROLMENT: dropout_reenrolment,
}
