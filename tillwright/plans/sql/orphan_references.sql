WITH orphans (key_name, key_value, total_amount, date) AS (
    SELECT 'product_id', product_id, total_amount, date FROM sales_data ANTI JOIN product_data USING (product_id)
    UNION ALL
    SELECT 'customer_id', customer_id, total_amount, date FROM sales_data ANTI JOIN customer_data USING (customer_id)
)
SELECT key_name, key_value, count(*) AS sale_count,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue, max(date) AS last_date
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
