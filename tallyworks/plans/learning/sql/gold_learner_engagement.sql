-- uses: silver_enrolments
SELECT learner_id, learner_name, city, subscription_type, course_id, course_title, category,
       status, progress_pct, last_activity_date,
       coalesce(max(last_activity_date) OVER () - last_activity_date, 999)::INTEGER
           AS days_since_activity,
       if(days_since_activity > 30, 'Disengaged', if(days_since_activity > 7, 'At Risk', 'Active'))
           AS engagement_status,
       enrol_date
FROM silver_enrolments
QUALIFY status IN ('In Progress', 'Not Started')
