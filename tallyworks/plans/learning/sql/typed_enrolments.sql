-- Every raw enrolment row in its silver types, with the raw row beside it.
SELECT nullif(COLUMNS('_id$|^status|^certificate'), ''),
       TRY_CAST(regexp_extract(COLUMNS('_date$'), '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE),
       TRY_CAST(regexp_extract(COLUMNS('^progress|^attempts|^feedback'), '^ *([+-]?\d+) *$', 1)
                AS INTEGER),
       TRY_CAST(regexp_extract(assessment_score, '^ *([+-]?[\d.]+) *$', 1) AS DECIMAL(5,2))
           AS assessment_score,
       raw
FROM enrolment_activity raw
