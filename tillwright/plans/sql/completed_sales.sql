SELECT *, coalesce(total_amount > 0 AND isfinite(total_amount), false) AS is_clean
FROM sales_data
WHERE status = 'completed'
