-- uses: gold_course_completion
SELECT * EXCLUDE (course_id, total_dropped, avg_assessment_score, avg_completion_days)
FROM gold_course_completion
