-- Kaplan-Meier estimate by a self-join over the few distinct waits.
WITH lines AS (
    SELECT * FROM fact_order_line QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
),
dates AS (
    SELECT DISTINCT customer_key, full_date FROM lines JOIN dim_date USING (date_key) WHERE customer_key IN (SELECT customer_key FROM dim_customer)
),
customers AS (
    SELECT customer_key, list(full_date ORDER BY full_date) AS days FROM dates GROUP BY customer_key
),
waits AS (
    SELECT CAST(coalesce(days[2], (SELECT max(full_date) FROM dates)) - days[1] AS INTEGER) AS wait, len(days) > 1 AS came FROM customers
),
steps AS (
    SELECT w.wait AS days_after_first, (SELECT count(*) FROM waits o WHERE o.wait >= w.wait) AS at_risk, count(*) AS returned
    FROM waits w WHERE came GROUP BY w.wait
)
SELECT s.days_after_first, s.at_risk, s.returned, (SELECT product(1 - o.returned / o.at_risk) FROM steps o WHERE o.days_after_first <= s.days_after_first) AS waiting_share
FROM steps s
