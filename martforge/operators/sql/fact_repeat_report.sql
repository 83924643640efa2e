SELECT order_line_key, count(DISTINCT loaded_at) AS versions, count(*) - count(DISTINCT loaded_at) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fact_order_line GROUP BY order_line_key HAVING count(*) > 1
