WITH customers AS (
    SELECT customer_id, (DATE '2026-01-01' - timezone('UTC', max(date))::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(total_amount) AS total_spent
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
      AND customer_id IS NOT NULL AND timezone('UTC', date) < '2026-01-01'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_spent, 2)) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
