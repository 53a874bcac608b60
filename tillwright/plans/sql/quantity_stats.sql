SELECT min(quantity) AS min_qty, max(quantity) AS max_qty, avg(quantity) AS avg_qty
FROM sales_data
