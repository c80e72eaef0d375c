-- uses: latest_per_learner_and_course
SELECT learner_id, learner_name, city, subscription_type, course_id, course_title, category,
       enrol_date, status, progress_pct, attempts,
       if(attempts > 1, 'Yes', 'No') AS is_reenrolment,
       CASE status WHEN 'Completed' THEN status WHEN 'In Progress' THEN status
                   WHEN 'Dropped' THEN 'Dropped - At Risk' ELSE 'Not Started'
       END AS learner_outcome,
       assessment_score, certificate_issued
FROM latest_per_learner_and_course
