-- uses: silver_enrolments
SELECT city, count(DISTINCT learner_id) AS total_learners, count(*) AS total_enrolments,
       round(avg(if(status = 'Completed', 100, 0))::DECIMAL(38,10), 2)::DOUBLE
           AS completion_rate_pct
FROM silver_enrolments GROUP BY ALL
