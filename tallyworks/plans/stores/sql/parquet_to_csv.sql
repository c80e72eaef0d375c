SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM store_transactions WHERE user_id IS NOT NULL
