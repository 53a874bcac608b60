WITH sales AS (
    SELECT * REPLACE (if(isfinite(unit_price), unit_price, NULL) AS unit_price,
                      if(isfinite(total_amount), total_amount, NULL) AS total_amount)
    FROM sales_data
), months AS (
    SELECT strftime(timezone('UTC', date), '%Y-%m') AS label, coalesce(sum(total_amount), 0) AS total,
           count(*) AS orders
    FROM sales WHERE status = 'completed' GROUP BY label
), regions AS (
    SELECT region AS label, coalesce(sum(total_amount), 0) AS total, count(*) AS orders, avg(total_amount) AS mean
    FROM sales WHERE status = 'completed' GROUP BY label
)
SELECT 'sales_page' AS dataset,
       row_number() OVER (
           ORDER BY sale_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, quantity NULLS FIRST,
                    unit_price NULLS FIRST, total_amount NULLS FIRST, date NULLS FIRST, region NULLS FIRST,
                    payment_method NULLS FIRST, status NULLS FIRST
       )::INTEGER AS position,
       sale_id AS label, total_amount AS total_sales, 1::BIGINT AS order_count, NULL::DOUBLE AS avg_order_value
FROM sales
QUALIFY position <= 1000
UNION ALL
SELECT 'monthly_trends', row_number() OVER (ORDER BY label NULLS FIRST)::INTEGER, *, NULL FROM months
UNION ALL
SELECT 'sales_by_region', row_number() OVER (ORDER BY round(total, 2) DESC, label NULLS FIRST)::INTEGER, * FROM regions
