SELECT product_key, count(*) AS rules, count(DISTINCT category_key) AS categories, min(unit_price) AS min_price, max(unit_price) AS max_price
FROM price_rules GROUP BY product_key HAVING count(*) > 1
