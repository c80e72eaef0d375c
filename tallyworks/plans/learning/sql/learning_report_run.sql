-- uses: course_completion_report repeat_enrolments course_rank_in_category latest_enrolments
-- uses: assessment_difficulty_report disengaged_learners top_instructors category_completion
-- uses: reenrolment_outcomes city_completion
SELECT * FROM (VALUES
    (1, 'course_completion_report', (SELECT count(*) FROM course_completion_report)),
    (2, 'repeat_enrolments', (SELECT count(*) FROM repeat_enrolments)),
    (3, 'course_rank_in_category', (SELECT count(*) FROM course_rank_in_category)),
    (4, 'latest_enrolments', (SELECT count(*) FROM latest_enrolments)),
    (5, 'assessment_difficulty_report', (SELECT count(*) FROM assessment_difficulty_report)),
    (6, 'disengaged_learners', (SELECT count(*) FROM disengaged_learners)),
    (7, 'top_instructors', (SELECT count(*) FROM top_instructors)),
    (8, 'category_completion', (SELECT count(*) FROM category_completion)),
    (9, 'reenrolment_outcomes', (SELECT count(*) FROM reenrolment_outcomes)),
    (10, 'city_completion', (SELECT count(*) FROM city_completion))
) results(report_no, report_name, row_count)
