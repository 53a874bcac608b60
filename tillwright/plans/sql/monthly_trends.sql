SELECT year(timezone('UTC', date))::INTEGER AS year, month(timezone('UTC', date))::INTEGER AS month,
       strftime(timezone('UTC', date), '%Y-%m') AS period,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sales, count(*) AS order_count
FROM sales_data
WHERE status = 'completed'
GROUP BY ALL
