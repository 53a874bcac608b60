WITH keys (key_name, key_value, stored) AS (
    SELECT 'product_id', product_id, true FROM product_data
    UNION ALL SELECT 'product_id', product_id, false FROM incoming_products
    UNION ALL SELECT 'customer_id', customer_id, true FROM customer_data
    UNION ALL SELECT 'customer_id', customer_id, false FROM incoming_customers
    UNION ALL SELECT 'email', email, true FROM customer_data
    UNION ALL SELECT 'email', email, false FROM incoming_customers
)
SELECT key_name, key_value, count(*) AS occurrences, count(*) FILTER (stored) AS stored_occurrences
FROM keys
GROUP BY ALL
HAVING count(*) > 1 AND bool_or(NOT stored)
