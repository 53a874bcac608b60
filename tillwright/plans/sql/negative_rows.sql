SELECT *
FROM sales_data
WHERE total_amount < 0 OR quantity < 0
