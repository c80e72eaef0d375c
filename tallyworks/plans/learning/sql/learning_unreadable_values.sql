-- uses: typed_enrolments typed_learners typed_courses
SELECT table_name, cell[1] AS column_name, cell[2] AS raw_value, count(*) AS n_rows
FROM (
    SELECT 'enrolment_activity' AS table_name, unnest([
        ('enrol_date', raw.enrol_date, enrol_date IS NULL),
        ('expected_completion_date', raw.expected_completion_date,
         expected_completion_date IS NULL),
        ('actual_completion_date', raw.actual_completion_date, actual_completion_date IS NULL),
        ('last_activity_date', raw.last_activity_date, last_activity_date IS NULL),
        ('progress_pct', raw.progress_pct, progress_pct IS NULL),
        ('assessment_score', raw.assessment_score, assessment_score IS NULL),
        ('attempts', raw.attempts, attempts IS NULL),
        ('feedback_rating', raw.feedback_rating, feedback_rating IS NULL)]) AS cell
    FROM typed_enrolments
    UNION ALL
    SELECT 'learners', ('registration_date', raw.registration_date, registration_date IS NULL)
    FROM typed_learners
    UNION ALL
    SELECT 'courses', unnest([('duration_hours', raw.duration_hours, duration_hours IS NULL),
                              ('price_inr', raw.price_inr, price_inr IS NULL)])
    FROM typed_courses
)
WHERE cell[2] <> '' AND cell[3]
GROUP BY ALL
