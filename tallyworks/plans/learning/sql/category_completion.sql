-- uses: silver_enrolments
SELECT category, count(DISTINCT course_id) AS total_courses, count(*) AS total_enrolled,
       count(*) FILTER (status = 'Completed') AS total_completed,
       round((100 * total_completed / total_enrolled)::DECIMAL(38,10), 2)::DOUBLE
           AS overall_completion_rate_pct,
       count(*) FILTER (status = 'Dropped') AS total_dropped
FROM silver_enrolments GROUP BY category
