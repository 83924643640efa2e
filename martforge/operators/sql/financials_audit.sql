WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
SELECT order_line_key, 'net' AS rule, net_amount AS stored_amount, gross_amount - discount_amount AS expected_amount
FROM cur WHERE net_amount <> gross_amount - discount_amount
UNION ALL SELECT order_line_key, 'cost', cost_amount, round(gross_amount * 0.6, 2) FROM cur WHERE cost_amount <> round(gross_amount * 0.6, 2)
UNION ALL SELECT order_line_key, 'profit', profit_amount, net_amount - cost_amount FROM cur WHERE profit_amount <> net_amount - cost_amount
