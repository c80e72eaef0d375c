(SELECT 'head' AS side, * FROM store_transactions ORDER BY arrival_no LIMIT 5)
UNION ALL
(SELECT 'tail', * FROM store_transactions ORDER BY arrival_no DESC LIMIT 5)
