WITH delivered AS (
    SELECT DISTINCT *
    FROM incoming_sales
    WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL
      AND quantity >= 1 AND total_amount >= 0 AND isfinite(total_amount)
), sales AS (
    SELECT * FROM sales_data UNION ALL SELECT * EXCLUDE (row_id, received_at) FROM delivered
)
SELECT 'period' AS lookup, * FROM sales WHERE date >= '2025-12-15 00:00:00+00' AND date < '2026-01-15 00:00:00+00'
UNION ALL BY NAME
SELECT 'customer' AS lookup, * FROM sales WHERE customer_id = 'C0042'
UNION ALL BY NAME
SELECT 'product' AS lookup, * FROM sales WHERE product_id = 'P007'
UNION ALL BY NAME
SELECT 'region' AS lookup, * FROM sales
WHERE region = 'West' AND date >= '2025-01-01 00:00:00+00' AND date < '2026-01-01 00:00:00+00'
UNION ALL BY NAME
SELECT 'price' AS lookup, * FROM product_data WHERE category = 'Garden' AND price >= 20 AND price < 80
UNION ALL BY NAME
SELECT 'registered' AS lookup, * FROM customer_data
WHERE registration_date >= '2025-03-01 00:00:00+00' AND registration_date < '2025-04-01 00:00:00+00'
UNION ALL BY NAME
SELECT 'email' AS lookup, * FROM customer_data WHERE email IN (SELECT email FROM incoming_customers)
