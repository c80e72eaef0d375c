-- uses: silver_enrolments
SELECT *, (dense_rank() OVER (PARTITION BY category ORDER BY course_completion_rate DESC))::INTEGER
           AS rank_in_category
FROM (
    SELECT instructor_name, category, course_title, count(*) AS total_enrolled,
           round(avg(if(status = 'Completed', 100, 0))::DECIMAL(38,10), 2)::DOUBLE
               AS course_completion_rate
    FROM silver_enrolments GROUP BY ALL
)
