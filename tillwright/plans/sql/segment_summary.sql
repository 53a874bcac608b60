WITH customers AS (
    SELECT sum(total_amount) AS spend
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
    GROUP BY customer_id
)
SELECT CASE WHEN round(spend, 2) >= 5000 THEN 'High Value'
            WHEN round(spend, 2) >= 2000 THEN 'Medium Value'
            ELSE 'Low Value' END AS segment,
       count(*) AS customer_count, avg(spend) AS avg_customer_value, sum(spend) AS segment_revenue
FROM customers
GROUP BY segment
