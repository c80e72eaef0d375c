SELECT *, base_price * 1.18::DOUBLE AS final_price
FROM (
    SELECT arrival_no, transaction_id, user_id, product_category AS category,
           coalesce(status, 'Unknown') AS status,
           try_strptime(
               regexp_extract(raw_timestamp, '^ *(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?) *$', 1),
               ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS event_time,
           TRY_CAST(regexp_extract(base_price, '^ *([+-]?[\d.]+) *$', 1) AS DOUBLE) AS base_price
    FROM store_transactions
)
