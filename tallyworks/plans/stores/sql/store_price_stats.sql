SELECT if(grouping(store_id) = 1, 'all', 'store') AS scope, store_id,
       min(known) AS min_price, max(known) AS max_price, avg(known) AS avg_price
FROM (SELECT store_id, if(isnan(price), NULL, price) AS known FROM store_transactions)
GROUP BY ROLLUP (store_id)
