SELECT region, count(*) AS total_orders, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
       sum(quantity)::BIGINT AS total_quantity
FROM sales_data
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
GROUP BY region
