WITH years AS (
    SELECT customer_id, year(timezone('UTC', date)) AS year, sum(total_amount) AS spend,
           CASE WHEN round(spend, 2) >= 5000 THEN 'High Value'
                WHEN round(spend, 2) >= 2000 THEN 'Medium Value'
                ELSE 'Low Value' END AS segment
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount) AND customer_id IS NOT NULL
    GROUP BY customer_id, year
)
SELECT coalesce(a.segment, 'Inactive') AS from_segment, coalesce(b.segment, 'Inactive') AS to_segment,
       count(*) AS customer_count, coalesce(sum(a.spend), 0) AS from_revenue, coalesce(sum(b.spend), 0) AS to_revenue
FROM (SELECT * FROM years WHERE year = 2024) a FULL JOIN (SELECT * FROM years WHERE year = 2025) b USING (customer_id)
GROUP BY ALL
