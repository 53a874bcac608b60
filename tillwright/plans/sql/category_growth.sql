WITH months AS (
    SELECT category, date_trunc('month', timezone('UTC', date)) AS month, sum(total_amount) AS revenue
    FROM sales_data LEFT JOIN product_data USING (product_id)
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount) AND date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, strftime(m.month, '%Y-%m') AS year_month, m.revenue,
       m.revenue / a.revenue AS month_ratio, m.revenue / b.revenue AS year_ratio
FROM months m
LEFT JOIN months a ON a.category IS NOT DISTINCT FROM m.category AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category IS NOT DISTINCT FROM m.category AND b.month = m.month - INTERVAL 1 YEAR
