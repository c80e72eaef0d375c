WITH filled AS (
    SELECT count(nullif(COLUMNS(*)::VARCHAR, if(typeof(COLUMNS(*)) = 'DOUBLE', 'nan', '')))
    FROM product_catalog
), totals AS (
    SELECT list_value(*COLUMNS(*)) AS counts, (SELECT count(*) FROM product_catalog) AS row_count
    FROM filled
), described AS (
    SELECT *, (row_number() OVER ())::INTEGER AS column_position FROM (DESCRIBE product_catalog)
)
SELECT column_name, column_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type,
       row_count, len(counts)::INTEGER AS column_count, counts[column_position] AS non_null_count,
       row_count - non_null_count AS null_count
FROM described, totals
