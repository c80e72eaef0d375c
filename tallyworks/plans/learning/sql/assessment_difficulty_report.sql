-- uses: gold_assessment_performance
SELECT course_title, category, difficulty_level, total_assessed, avg_score, pass_rate_pct,
       avg_attempts,
       if(pass_rate_pct < 50, 'High Difficulty — Bottleneck', difficulty_flag) AS difficulty_flag
FROM gold_assessment_performance
