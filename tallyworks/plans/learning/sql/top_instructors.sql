-- uses: gold_instructor_effectiveness
SELECT rank_by_completion, * EXCLUDE (rank_by_completion, instructor_id)
FROM gold_instructor_effectiveness
ORDER BY rank_by_completion, instructor_id NULLS FIRST, instructor_name NULLS FIRST
LIMIT 5
