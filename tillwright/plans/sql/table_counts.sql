SELECT 'product_data' AS table_name, count(*) AS row_count FROM product_data
UNION ALL
SELECT 'customer_data', count(*) FROM customer_data
UNION ALL
SELECT 'sales_data', count(*) FROM sales_data
