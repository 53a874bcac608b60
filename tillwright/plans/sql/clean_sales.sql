SELECT *
FROM sales_data
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
