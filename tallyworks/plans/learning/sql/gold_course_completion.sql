-- uses: silver_enrolments
SELECT course_id, course_title, category, difficulty_level, instructor_name,
       count(*) AS total_enrolled,
       count(*) FILTER (status = 'Completed') AS total_completed,
       count(*) FILTER (status = 'Dropped') AS total_dropped,
       round(avg(assessment_score)::DECIMAL(38,10), 2)::DECIMAL(6,2) AS avg_assessment_score,
       round(avg(learning_duration_days)::DECIMAL(38,10), 2)::DOUBLE AS avg_completion_days,
       round((100 * total_completed / total_enrolled)::DECIMAL(38,10), 2)::DOUBLE
           AS completion_rate_pct,
       round((100 * total_dropped / total_enrolled)::DECIMAL(38,10), 2)::DOUBLE AS dropout_rate_pct,
       if(completion_rate_pct < 40, 'At Risk',
          if(completion_rate_pct < 60, 'Moderate', 'High Completion')) AS completion_flag
FROM silver_enrolments
GROUP BY course_id, course_title, category, difficulty_level, instructor_name
