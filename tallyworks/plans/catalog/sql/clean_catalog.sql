SELECT DISTINCT product_id,
       coalesce(nullif(COLUMNS(['title', 'product_description']), ''), 'Unknown'),
       if(NOT isnan(rating), rating, 0) AS rating,
       coalesce(ratings_count, 0) AS ratings_count,
       if(NOT isnan(initial_price), initial_price, 0) AS initial_price,
       if(NOT isnan(discount), discount, 0) AS discount,
       coalesce(nullif(COLUMNS(* EXCLUDE (product_id, title, product_description, rating,
                                          ratings_count, initial_price, discount)), ''), 'Unknown'),
       1 AS quantity,
       if(NOT isnan(initial_price), initial_price, 0) AS total_amount
FROM product_catalog
