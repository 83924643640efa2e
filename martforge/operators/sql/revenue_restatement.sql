-- The feed as it stood at the end of each load month, recounted from scratch.
WITH loads AS (
    SELECT *, year(loaded_at) * 12 + month(loaded_at) - 1 AS load_month FROM fact_order_line
),
months AS (
    SELECT unnest(range(min(load_month), max(load_month) + 1)) AS as_of FROM loads
),
states AS (
    SELECT as_of, date_key, net_amount
    FROM months JOIN loads ON load_month <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_line_key ORDER BY loaded_at DESC) = 1
),
counted AS (
    SELECT year, month, as_of, count(*) AS lines, coalesce(sum(net_amount), 0) AS revenue
    FROM states JOIN dim_date USING (date_key)
    GROUP BY year, month, as_of
),
spans AS (
    SELECT year, month, unnest(range(min(as_of), (SELECT max(as_of) + 1 FROM months))) AS as_of FROM counted GROUP BY year, month
)
SELECT
    year,
    month,
    CAST(as_of // 12 * 100 + as_of % 12 + 1 AS INTEGER) AS as_of_month,
    coalesce(lines, 0) AS lines,
    CAST(coalesce(revenue, 0) AS DECIMAL(25, 2)) AS revenue,
    CAST(coalesce(revenue, 0) - lag(coalesce(revenue, 0)) OVER (PARTITION BY year, month ORDER BY as_of) AS DECIMAL(25, 2)) AS revenue_change
FROM spans LEFT JOIN counted USING (year, month, as_of)
