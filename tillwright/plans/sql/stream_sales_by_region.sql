SELECT region, coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sales, count(*) AS order_count,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_order_value
FROM sales_data
WHERE status = 'completed'
GROUP BY region
