-- uses: silver_enrolments gold_course_completion gold_learner_engagement
-- uses: gold_instructor_effectiveness gold_assessment_performance gold_dropout_reenrolment
SELECT * FROM (VALUES
    ('bronze', 'learners', (SELECT count(*) FROM learners)),
    ('bronze', 'courses', (SELECT count(*) FROM courses)),
    ('bronze', 'enrolment_activity', (SELECT count(*) FROM enrolment_activity)),
    ('silver', 'silver_enrolments', (SELECT count(*) FROM silver_enrolments)),
    ('gold', 'gold_course_completion', (SELECT count(*) FROM gold_course_completion)),
    ('gold', 'gold_learner_engagement', (SELECT count(*) FROM gold_learner_engagement)),
    ('gold', 'gold_instructor_effectiveness', (SELECT count(*) FROM gold_instructor_effectiveness)),
    ('gold', 'gold_assessment_performance', (SELECT count(*) FROM gold_assessment_performance)),
    ('gold', 'gold_dropout_reenrolment', (SELECT count(*) FROM gold_dropout_reenrolment))
) stored(layer, table_name, row_count)
