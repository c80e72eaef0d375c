-- uses: silver_enrolments
SELECT learner_id, any_value(learner_name) AS learner_name,
       course_id, any_value(course_title) AS course_title,
       count(*) AS enrolment_count, max(attempts) AS max_attempts
FROM silver_enrolments GROUP BY ALL HAVING enrolment_count >= 2
