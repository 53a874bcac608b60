WITH clean AS (
    SELECT strftime(timezone('UTC', date), '%Y-%m') AS year_month, region, category, customer_id, total_amount
    FROM sales_data LEFT JOIN product_data USING (product_id)
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
)
SELECT grouping(year_month, region, category)::INTEGER AS level, year_month, region, category,
       count(*) AS order_count, sum(total_amount) AS revenue, count(DISTINCT customer_id) AS customer_count
FROM clean
GROUP BY CUBE (year_month, region, category)
HAVING count(*) > 0
