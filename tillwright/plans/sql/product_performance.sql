SELECT product_id, name AS product_name, category, coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_revenue,
       avg(unit_price) FILTER (isfinite(unit_price)) AS avg_price, count(*) AS total_orders
FROM sales_data JOIN product_data USING (product_id)
GROUP BY ALL
