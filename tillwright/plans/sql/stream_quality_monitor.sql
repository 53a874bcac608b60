SELECT timezone('UTC', received_at)::DATE AS day, count(DISTINCT row_id) AS total_records,
       count(*) - count(DISTINCT row_id) AS redeliveries,
       count(DISTINCT row_id) FILTER (
           sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR total_amount IS NULL
       ) AS null_records,
       count(DISTINCT row_id) FILTER (quantity < 0 OR total_amount < 0) AS negative_records,
       count(DISTINCT row_id) FILTER (epoch_us(received_at) - epoch_us(date) > 86400e6) AS late_records
FROM incoming_sales
GROUP BY day
