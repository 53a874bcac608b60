WITH sales AS (
    SELECT strftime(timezone('UTC', date), '%Y-%m') AS year_month, status = 'completed' AS completed,
           if(isfinite(total_amount), total_amount, 0) AS amount
    FROM sales_data
)
SELECT year_month, count(*) AS all_orders, count(*) FILTER (completed) AS completed_orders,
       count(*) FILTER (completed AND amount > 0) AS clean_orders, sum(amount) AS all_revenue,
       sum(if(completed, amount, 0)) AS completed_revenue, sum(if(completed AND amount > 0, amount, 0)) AS clean_revenue
FROM sales
GROUP BY year_month
