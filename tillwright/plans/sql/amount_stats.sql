SELECT min(total_amount) AS min_amount, max(total_amount) AS max_amount, avg(total_amount) AS avg_amount
FROM sales_data
WHERE isfinite(total_amount)
