WITH latest AS (
    SELECT * EXCLUDE (row_id, received_at)
    FROM incoming_sales
    WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL
      AND quantity >= 1 AND total_amount >= 0 AND isfinite(total_amount)
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT region, count(*) AS order_count, sum(total_amount) AS total_sales
FROM latest
WHERE status = 'completed'
GROUP BY region
