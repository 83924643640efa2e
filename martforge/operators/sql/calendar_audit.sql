WITH cur AS (
  SELECT * FROM fact_order_line
  QUALIFY row_number() OVER (PARTITION BY order_line_key ORDER BY loaded_at DESC) = 1
)
, lines AS (SELECT date_key, count(*) AS order_lines FROM cur GROUP BY date_key)
, real AS (SELECT try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS d FROM lines WHERE date_key BETWEEN 10000101 AND 99991231)
, days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM real)
, made AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_key, d AS full_date, day(d) AS day, month(d) AS month, rpad(monthname(d), 9, ' ') AS month_name,
         quarter(d) AS quarter, year(d) AS year, (dayofyear(d) - 1) // 7 + 1 AS week_number
  FROM days
)
SELECT m.*, coalesce(order_lines, 0) AS order_lines,
       CASE WHEN s.date_key IS NULL THEN 'missing'
            WHEN (m.full_date, m.day, m.month, m.month_name, m.quarter, m.year, m.week_number)
                 = (s.full_date, s.day, s.month, s.month_name, s.quarter, s.year, s.week_number) THEN 'same'
            ELSE 'different' END AS status
FROM made m LEFT JOIN lines USING (date_key) LEFT JOIN dim_date s USING (date_key)
