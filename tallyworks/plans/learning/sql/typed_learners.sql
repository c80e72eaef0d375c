SELECT nullif(COLUMNS(* EXCLUDE registration_date), ''),
       TRY_CAST(regexp_extract(registration_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
           AS registration_date,
       raw
FROM learners raw
