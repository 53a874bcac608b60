SELECT strftime(timezone('UTC', date), '%Y-%m') AS year_month, region, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date, sum(quantity)::BIGINT AS total_quantity
FROM sales_data
GROUP BY ALL
