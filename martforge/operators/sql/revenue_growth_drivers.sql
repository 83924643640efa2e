-- Every pair of consecutive months, product by product.
WITH lines AS (
    SELECT * FROM fact_order_line QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
),
sums AS (
    SELECT year, month, product_key, sum(quantity) AS u, sum(net_amount) AS r
    FROM lines JOIN dim_date USING (date_key) WHERE net_amount IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT year, month, lag(year) OVER w AS y0, lag(month) OVER w AS m0 FROM (SELECT DISTINCT year, month FROM sums) WINDOW w AS (ORDER BY year, month)
),
pairs AS (
    SELECT m.year, m.month, m.y0, coalesce(a.u, 0) AS u1, coalesce(a.r, 0) AS r1, coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0
    FROM months m
    JOIN (SELECT DISTINCT product_key FROM sums) ON true
    LEFT JOIN sums a USING (year, month, product_key)
    LEFT JOIN sums b ON b.year = m.y0 AND b.month = m.m0 AND b.product_key = a.product_key
    WHERE a.product_key IS NOT NULL
    UNION ALL
    SELECT m.year, m.month, m.y0, 0, 0, b.u, b.r
    FROM months m JOIN sums b ON b.year = m.y0 AND b.month = m.m0
    WHERE NOT EXISTS (SELECT 1 FROM sums a WHERE a.year = m.year AND a.month = m.month AND a.product_key = b.product_key)
),
effects AS (
    SELECT year, month, any_value(y0) IS NULL AS first, sum(r1) AS revenue, sum(r1 - r0) AS change,
        coalesce(sum((u1 - u0) * CAST(r0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS volume,
        coalesce(sum(CAST(r1 AS DOUBLE) - u1 * CAST(r0 AS DOUBLE) / u0) FILTER (u0 > 0 AND u1 > 0), 0) AS price,
        coalesce(sum(r1 - r0) FILTER (NOT (u0 > 0 AND u1 > 0)), 0) AS other
    FROM pairs GROUP BY year, month
)
SELECT
    year,
    month,
    CAST(revenue AS DECIMAL(25, 2)) AS revenue,
    CASE WHEN NOT first THEN CAST(change AS DECIMAL(25, 2)) END AS revenue_change,
    CASE WHEN NOT first THEN CASE WHEN abs(volume) < 0.001 THEN 0 ELSE volume END END AS volume_effect,
    CASE WHEN NOT first THEN CASE WHEN abs(price) < 0.001 THEN 0 ELSE price END END AS price_effect,
    CASE WHEN NOT first THEN CAST(other AS DECIMAL(25, 2)) END AS range_effect
FROM effects
