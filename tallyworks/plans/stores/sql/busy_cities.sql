SELECT city, count(*) AS total_count FROM store_transactions GROUP BY city HAVING total_count > 100
