-- uses: silver_enrolments
SELECT DISTINCT ON (learner_id, course_id) *
FROM silver_enrolments ORDER BY enrol_date DESC NULLS LAST, enrolment_id DESC
