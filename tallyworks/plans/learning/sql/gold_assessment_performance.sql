-- uses: silver_enrolments
SELECT course_id, course_title, category, difficulty_level, instructor_name,
       count(*) AS total_assessed,
       round(avg(assessment_score)::DECIMAL(38,10), 2)::DECIMAL(6,2) AS avg_score,
       min(assessment_score)::DECIMAL(6,2) AS min_score,
       max(assessment_score)::DECIMAL(6,2) AS max_score,
       count(*) FILTER (assessment_score >= 60) AS total_passed,
       round(avg(attempts)::DECIMAL(38,10), 2)::DOUBLE AS avg_attempts,
       round((100 * total_passed / total_assessed)::DECIMAL(38,10), 2)::DOUBLE AS pass_rate_pct,
       if(pass_rate_pct >= 70, 'Accessible',
          if(pass_rate_pct >= 50, 'Moderate Difficulty', 'High Difficulty - Bottleneck'))
           AS difficulty_flag
FROM silver_enrolments WHERE assessment_score IS NOT NULL
GROUP BY course_id, course_title, category, difficulty_level, instructor_name
