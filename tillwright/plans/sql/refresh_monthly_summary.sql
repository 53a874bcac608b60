WITH batch AS (
    SELECT DISTINCT *
    FROM incoming_sales
    WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL
      AND quantity >= 1 AND total_amount >= 0 AND isfinite(total_amount)
), sales AS (
    SELECT *, false AS appended FROM sales_data
    UNION ALL
    SELECT * EXCLUDE (row_id, received_at), true FROM batch
)
SELECT year(timezone('UTC', date))::INTEGER AS year, month(timezone('UTC', date))::INTEGER AS month, region,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sales,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_sale_amount,
       count(DISTINCT customer_id) AS unique_customers_count, bool_or(appended) AS refreshed
FROM sales
GROUP BY ALL
