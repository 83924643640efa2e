WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT CASE WHEN coalesce(sum(net_amount), 0) > 0
            THEN round(100 * sum(profit_amount) / sum(net_amount), 2) ELSE 0 END AS profit_margin_pct
FROM cur
