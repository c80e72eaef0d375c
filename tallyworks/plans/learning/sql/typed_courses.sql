SELECT nullif(COLUMNS(* EXCLUDE (duration_hours, price_inr)), ''),
       TRY_CAST(regexp_extract(duration_hours, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS duration_hours,
       TRY_CAST(regexp_extract(price_inr, '^ *([+-]?[\d.]+) *$', 1) AS DECIMAL(10,2)) AS price_inr,
       raw
FROM courses raw
