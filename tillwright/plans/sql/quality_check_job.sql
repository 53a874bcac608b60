SELECT count(*) AS total_records, count(sale_id) AS non_null_sale_ids, count(total_amount) AS non_null_amounts,
       count(*) FILTER (status = 'completed') AS completed_records,
       count(*) FILTER (
           sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR total_amount IS NULL
       ) AS null_records,
       count(*) FILTER (total_amount < 0 OR quantity < 0) AS negative_records,
       (SELECT count(*) FROM (SELECT sale_id FROM sales_data GROUP BY sale_id HAVING count(sale_id) > 1))
           AS duplicate_records,
       min(quantity) AS min_qty, max(quantity) AS max_qty, avg(quantity) AS avg_qty,
       min(total_amount) FILTER (isfinite(total_amount)) AS min_amount,
       max(total_amount) FILTER (isfinite(total_amount)) AS max_amount,
       avg(total_amount) FILTER (isfinite(total_amount)) AS avg_amount
FROM sales_data
