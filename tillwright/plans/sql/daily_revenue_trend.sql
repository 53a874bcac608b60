WITH days AS (
    SELECT region, timezone('UTC', date)::DATE AS day, count(*) AS order_count, sum(total_amount) AS revenue
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount) AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY region ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_7_days,
       sum(revenue) OVER (PARTITION BY region, year(day) ORDER BY day) AS year_to_date
FROM days
