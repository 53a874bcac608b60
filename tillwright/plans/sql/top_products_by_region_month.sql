WITH revenues AS (
    SELECT region, strftime(timezone('UTC', date), '%Y-%m') AS year_month, product_id, sum(total_amount) AS revenue
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
      AND product_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT region, year_month,
       row_number() OVER (market ORDER BY round(revenue, 2) DESC, product_id)::INTEGER AS position,
       product_id, name AS product_name, revenue, 100 * revenue / sum(revenue) OVER market AS share_pct
FROM revenues LEFT JOIN product_data USING (product_id)
WINDOW market AS (PARTITION BY region, year_month)
QUALIFY position <= 10
