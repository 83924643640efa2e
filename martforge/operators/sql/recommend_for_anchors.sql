WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, p AS (SELECT product_key, min(product_name) AS product_name FROM dim_product GROUP BY 1),
pm AS (SELECT p.product_key, p.product_name, coalesce(max(c.category_key), 0) AS item_cat,
              least(coalesce(avg(CASE WHEN c.net_amount <> 0 THEN CAST(c.profit_amount AS DOUBLE) / CAST(c.net_amount AS DOUBLE) END), 0), 1) AS m,
              coalesce(sum(c.quantity), 0) AS sold, coalesce(max(c.date_key), 0) AS last_sold
       FROM p LEFT JOIN cur c ON c.product_key = p.product_key GROUP BY 1, 2),
n AS (SELECT customer_key, product_key, count(*) AS n FROM cur GROUP BY 1, 2),
fr AS (SELECT a.product_key AS anchor_key, b.product_key, sum(a.n * b.n) AS freq FROM n a JOIN n b USING (customer_key)
       WHERE a.product_key <> b.product_key GROUP BY 1, 2),
s AS (SELECT a.product_key AS anchor_key, c.product_key, c.product_name,
             round(15 * coalesce(fr.freq, 0) + CASE WHEN c.item_cat = a.item_cat AND a.item_cat <> 0 THEN 25 ELSE 0 END
                   + 40 * c.m + 0.2 * c.sold + CASE WHEN c.last_sold >= 20240201 THEN 10 ELSE 0 END, 2) AS recommendation_score
      FROM pm a JOIN pm c ON a.product_key <> c.product_key
      LEFT JOIN fr ON fr.anchor_key = a.product_key AND fr.product_key = c.product_key),
r AS (SELECT *, row_number() OVER (PARTITION BY anchor_key ORDER BY recommendation_score DESC, product_key) AS rec_rank FROM s)
SELECT anchor_key, CAST(rec_rank AS INTEGER) AS rec_rank, product_key, product_name, recommendation_score FROM r WHERE rec_rank <= 4
