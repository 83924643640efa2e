WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, l AS (SELECT c.*, d.full_date, d.year, d.month, min(d.full_date) OVER (PARTITION BY c.customer_key) AS first_date
          FROM cur c JOIN dim_date d ON c.date_key = d.date_key)
SELECT year, month,
       count(DISTINCT customer_key) FILTER (WHERE full_date = first_date) AS new_customers,
       count(DISTINCT customer_key) FILTER (WHERE full_date <> first_date) AS returning_customers,
       sum(net_amount) FILTER (WHERE full_date = first_date) AS new_revenue,
       sum(net_amount) FILTER (WHERE full_date <> first_date) AS returning_revenue
FROM l GROUP BY year, month
