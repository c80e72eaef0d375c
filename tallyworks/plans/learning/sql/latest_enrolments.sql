-- uses: latest_per_learner_and_course
SELECT enrolment_id, learner_id, learner_name, course_id, course_title, enrol_date, status,
       progress_pct, attempts, assessment_score,
       if(attempts > 1, 'Re-enrolment', 'First Attempt') AS enrolment_type
FROM latest_per_learner_and_course
