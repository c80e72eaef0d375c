SELECT * FROM (VALUES
    ('duplicate_enrolment_ids',
     (SELECT count(*)
      FROM (SELECT 1 FROM enrolment_activity GROUP BY enrolment_id HAVING count(*) > 1))),
    ('blank_instructor_names',
     (SELECT count(*) FROM courses WHERE coalesce(instructor_name, '') = '')),
    ('null_assessment_scores',
     (SELECT count(*) FROM enrolment_activity WHERE coalesce(assessment_score, '') = '')),
    ('instructor_names_still_blank',
     (SELECT count(*) FROM courses LEFT JOIN instructors USING (instructor_id)
      WHERE concat(instructor_name, name_lookup) = '')),
    ('rows_before_dedup', (SELECT count(*) FROM enrolment_activity)),
    ('rows_after_dedup', (SELECT count(DISTINCT enrolment_id) FROM enrolment_activity))
) checks(check_name, n)
