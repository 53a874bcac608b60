SELECT timezone('UTC', date_trunc('hour', timezone('UTC', date))) AS hour_start, category,
       count(*) AS order_count, sum(total_amount) AS revenue
FROM (SELECT DISTINCT * FROM incoming_sales) LEFT JOIN product_data USING (product_id)
WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
  AND epoch_us(received_at) - epoch_us(date) <= 86400e6
GROUP BY ALL
