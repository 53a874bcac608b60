SELECT 'product_data' AS object_name, 'table' AS kind, count(*) AS row_count FROM product_data
UNION ALL
SELECT 'customer_data', 'table', count(*) FROM customer_data
UNION ALL
SELECT 'sales_data', 'table', count(*) FROM sales_data
UNION ALL
SELECT 'monthly_sales_summary', 'view', count(*)
FROM (SELECT DISTINCT strftime(timezone('UTC', date), '%Y-%m'), region FROM sales_data)
UNION ALL
SELECT 'product_performance', 'view', count(*) FROM product_data SEMI JOIN sales_data USING (product_id)
