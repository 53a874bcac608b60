SELECT count(*) AS negative_records
FROM sales_data
WHERE total_amount < 0 OR quantity < 0
