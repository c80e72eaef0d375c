-- uses: clean_catalog
SELECT title, initial_price, rating, seller_name FROM clean_catalog WHERE initial_price > 1000
