SELECT c.* REPLACE (coalesce(spend, 0) AS total_purchases)
FROM customer_data c
LEFT JOIN (
    SELECT customer_id, sum(total_amount) AS spend
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
    GROUP BY customer_id
) USING (customer_id)
