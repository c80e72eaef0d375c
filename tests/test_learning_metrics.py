"""Boundary tests for the silver and gold layers, with hand-calculated expected values."""

from datetime import date, timedelta

from tallyworks.plans.learning import gold, reports, silver
from tallyworks.plans.learning.bronze import COURSES, ENROLMENTS, INSTRUCTORS
from tests.support import assert_same_rows, raw_frame, collect_tuples


def silver_of(spark, enrolments, **tables):
    """Build silver enrolments from partial rows, generating a unique ID for rows without one."""
    rows_with_ids = [
        {"enrolment_id": str(i), **row} for i, row in enumerate(enrolments)
    ]
    dimensions = silver.Details.read(
        lambda name: raw_frame(spark, name, tables.get(name, []))
    )
    return silver.build_silver_enrolments(
        raw_frame(spark, ENROLMENTS, rows_with_ids), dimensions
    )


def make_course_enrolments(course_id, num_passed, total):
    """Return `total` enrolments: `num_passed` completed and passed, the rest dropped and failed."""
    passed = {
        "course_id": course_id,
        "status": "Completed",
        "assessment_score": "59.995",
    }
    failed = {"course_id": course_id, "status": "Dropped", "assessment_score": "59.994"}
    return [passed] * num_passed + [failed] * (total - num_passed)


def test_deduplication_keeps_earliest_row_and_breaks_ties_on_typed_values(spark):
    rows = [
        ("earliest", "2024-02-01", "1"),
        ("earliest", "2024-01-01", "2"),
        ("undated", "2024-01-01", "1"),
        ("undated", "n/a", "2"),
        ("tied", "2024-01-01", "10"),
        ("tied", "2024-01-01", "9"),
    ]
    enrolments = [
        {"enrolment_id": key, "enrol_date": day, "progress_pct": pct}
        for key, day, pct in rows
    ]
    progress_by_id = dict(
        collect_tuples(silver_of(spark, enrolments), "enrolment_id", "progress_pct")
    )
    assert progress_by_id == {"earliest": 2, "undated": 2, "tied": 9}


def test_lookup_fills_only_blank_instructor_names(spark):
    courses = [
        {"course_id": "named", "instructor_id": "T", "instructor_name": "Own"},
        {"course_id": "blank", "instructor_id": "T", "instructor_name": ""},
        {"course_id": "stranger", "instructor_id": "X"},
    ]
    tables = {
        COURSES: courses,
        INSTRUCTORS: [{"instructor_id": "T", "name_lookup": "Listed"}],
    }
    expected = {"named": "Own", "blank": "Listed", "stranger": None, "unlisted": None}
    silver_df = silver_of(
        spark, [{"course_id": course_id} for course_id in expected], **tables
    )
    assert dict(collect_tuples(silver_df, "course_id", "instructor_name")) == expected


def test_completion_bands_use_rounded_rate(spark):
    rows = (
        make_course_enrolments("a", 399, 1000)
        + make_course_enrolments("b", 1601, 4003)
        + make_course_enrolments("c", 3, 5)
    )
    rows += make_course_enrolments("d", 3201, 8003)
    completion_df = gold.course_completion(silver_of(spark, rows))
    assert_same_rows(
        completion_df.select("completion_rate_pct", "completion_flag"),
        [
            (39.9, "At Risk"),
            (40.0, "Moderate"),
            (40.0, "Moderate"),
            (60.0, "High Completion"),
        ],
    )


def test_difficulty_band_lower_bounds_are_inclusive(spark):
    rows = (
        make_course_enrolments("a", 49, 100)
        + make_course_enrolments("b", 1, 2)
        + make_course_enrolments("c", 7, 10)
    )
    performance_df = gold.assessment_performance(silver_of(spark, rows))
    assert collect_tuples(
        reports.assessment_difficulty_report(performance_df), "difficulty_flag"
    ) == [
        ("High Difficulty \N{EM DASH} Bottleneck",),
        ("Moderate Difficulty",),
        ("Accessible",),
    ]


def test_days_since_activity_is_relative_to_latest_activity_across_statuses(spark):
    latest_activity = date(2024, 6, 30)
    rows = [
        {"status": "Completed", "last_activity_date": str(latest_activity)},
        {"status": "Not Started"},
    ]
    rows += [
        {
            "status": "In Progress",
            "last_activity_date": str(latest_activity - timedelta(days=days)),
        }
        for days in (7, 8, 30, 31)
    ]
    engagement_df = gold.learner_engagement(silver_of(spark, rows))
    assert dict(
        collect_tuples(engagement_df, "days_since_activity", "engagement_status")
    ) == {
        7: "Active",
        8: "At Risk",
        30: "At Risk",
        31: "Disengaged",
        999: "Disengaged",
    }


def test_instructor_rate_is_unweighted_and_category_rate_is_enrolment_weighted(spark):
    courses = [
        {"course_id": course_id, "instructor_id": "T", "category": "Music"}
        for course_id in "ab"
    ]
    silver_df = silver_of(
        spark,
        make_course_enrolments("a", 1, 1) + make_course_enrolments("b", 0, 9),
        courses=courses,
    )
    instructors_df = gold.instructor_effectiveness(silver_df)
    categories_df = reports.category_completion(gold.course_completion(silver_df))
    assert collect_tuples(
        instructors_df, "avg_completion_rate_pct", "performance_tier"
    ) == [(50.0, "Average")]
    assert collect_tuples(categories_df, "overall_completion_rate_pct") == [(10.0,)]
