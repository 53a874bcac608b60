SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_amount) AS total_revenue,
       avg(unit_price) FILTER (isfinite(unit_price)) AS avg_unit_price,
       min(unit_price) FILTER (isfinite(unit_price)) AS min_price,
       max(unit_price) FILTER (isfinite(unit_price)) AS max_price
FROM sales_data
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
GROUP BY product_id
