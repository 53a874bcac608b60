SELECT strftime(timezone('UTC', date), '%Y-%m') AS year_month, count(*) AS monthly_orders,
       sum(total_amount) AS monthly_revenue, avg(total_amount) AS avg_monthly_order,
       sum(quantity)::BIGINT AS monthly_quantity
FROM sales_data
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
GROUP BY year_month
