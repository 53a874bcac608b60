SELECT year(timezone('UTC', date))::INTEGER AS year, month(timezone('UTC', date))::INTEGER AS month, region,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sales,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_sale_amount,
       count(DISTINCT customer_id) AS unique_customers_count
FROM sales_data
GROUP BY ALL
