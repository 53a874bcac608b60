WITH members AS (
    SELECT customer_id, date_trunc('month', timezone('UTC', registration_date)) AS joined,
           count(*) OVER (PARTITION BY joined) AS cohort_size
    FROM customer_data
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, timezone('UTC', date))::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, sum(total_amount) AS revenue
FROM sales_data JOIN members USING (customer_id)
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount) AND month_offset >= 0
GROUP BY cohort, month_offset, cohort_size
