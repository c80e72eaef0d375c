SELECT product_id,
       nullif(array_to_string(list_transform(
           regexp_extract_all(bare, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS product_name,
       nullif(category, '') AS category,
       nullif(subcategory, '') AS subcategory,
       cost_price
FROM (SELECT *, regexp_replace(product_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
      FROM shop_products)
