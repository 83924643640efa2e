WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, g AS (SELECT k.category_name, round(sum(c.net_amount), 2) AS total_revenue
          FROM cur c LEFT JOIN dim_category k ON c.category_key = k.category_key GROUP BY 1)
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category_name ASC NULLS LAST) AS sort_order,
       category_name, total_revenue AS metric_value
FROM g
