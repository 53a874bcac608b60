SELECT payment_method, count(*) AS transaction_count, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_transaction_amount, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM sales_data
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
GROUP BY payment_method
