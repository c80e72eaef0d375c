-- uses: typed_enrolments typed_learners typed_courses
SELECT enrolment_id, learner_id, course_id, enrol_date, expected_completion_date,
       actual_completion_date, status, progress_pct, last_activity_date, assessment_score,
       attempts, feedback_rating, certificate_issued,
       (actual_completion_date - enrol_date)::INTEGER AS learning_duration_days,
       learner_name, email, city, subscription_type, registration_date,
       course_title, category, instructor_id,
       coalesce(instructor_name, nullif(name_lookup, '')) AS instructor_name,
       duration_hours, difficulty_level, price_inr
FROM typed_enrolments
LEFT JOIN typed_learners USING (learner_id)
LEFT JOIN typed_courses USING (course_id)
LEFT JOIN instructors USING (instructor_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY enrolment_id
    ORDER BY enrol_date NULLS FIRST, learner_id NULLS FIRST, course_id NULLS FIRST,
             expected_completion_date NULLS FIRST, actual_completion_date NULLS FIRST,
             status NULLS FIRST, progress_pct NULLS FIRST, last_activity_date NULLS FIRST,
             assessment_score NULLS FIRST, attempts NULLS FIRST, feedback_rating NULLS FIRST,
             certificate_issued NULLS FIRST)
