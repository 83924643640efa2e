WITH d AS (
  SELECT date_key, datediff('day', try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE,
                            CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
  FROM fact_order_line
)
SELECT date_key, count(*) AS rows, count(*) FILTER (WHERE delay > 2) AS late_rows, max(delay) AS max_delay_days
FROM d WHERE delay IS NOT NULL GROUP BY date_key
