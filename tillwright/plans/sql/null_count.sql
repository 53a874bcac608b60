SELECT count(*) AS null_records
FROM sales_data
WHERE sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR total_amount IS NULL
