SELECT customer_id, count(*) AS order_frequency, sum(total_amount) AS total_spent,
       avg(total_amount) AS avg_order_value, max(total_amount) AS max_order_value,
       CASE WHEN round(total_spent, 2) >= 5000 THEN 'High Value'
            WHEN round(total_spent, 2) >= 2000 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM sales_data
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
GROUP BY customer_id
