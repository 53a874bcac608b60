SELECT count(*) AS total, count(*) FILTER (status = 'completed') AS completed
FROM sales_data
