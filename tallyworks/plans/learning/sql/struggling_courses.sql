-- uses: gold_course_completion gold_assessment_performance
SELECT course_id, c.course_title, total_enrolled, dropout_rate_pct, pass_rate_pct
FROM gold_course_completion c JOIN gold_assessment_performance USING (course_id)
WHERE total_enrolled >= 10 AND dropout_rate_pct >= 20 AND pass_rate_pct < 70
