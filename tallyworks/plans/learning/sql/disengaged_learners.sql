-- uses: gold_learner_engagement
SELECT * EXCLUDE (course_id, status, enrol_date)
FROM gold_learner_engagement WHERE days_since_activity > 30
