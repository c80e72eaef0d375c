-- uses: silver_enrolments
WITH by_course AS (
    SELECT instructor_id, instructor_name, course_id, count(*) AS enrolled,
           round(avg(if(status = 'Completed', 100, 0))::DECIMAL(38,10), 2) AS rate,
           round(avg(assessment_score)::DECIMAL(38,11), 6) AS score,
           round(avg(feedback_rating)::DECIMAL(38,11), 6) AS feedback
    FROM silver_enrolments GROUP BY ALL
), by_instructor AS (
    SELECT instructor_id, instructor_name, count(course_id) AS total_courses,
           sum(enrolled)::BIGINT AS total_learners,
           round(avg(rate)::DECIMAL(38,10), 2)::DOUBLE AS avg_completion_rate_pct,
           round(avg(score)::DECIMAL(38,10), 2)::DECIMAL(6,2) AS avg_assessment_score,
           round(avg(feedback)::DECIMAL(38,10), 2)::DOUBLE AS avg_feedback_rating
    FROM by_course GROUP BY ALL
)
SELECT *, (dense_rank() OVER (ORDER BY avg_completion_rate_pct DESC))::INTEGER
           AS rank_by_completion,
       if(avg_completion_rate_pct < 40, 'Needs Review',
          if(avg_completion_rate_pct < 55, 'Average', 'Top Performer')) AS performance_tier
FROM by_instructor
