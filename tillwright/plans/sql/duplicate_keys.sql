SELECT sale_id, count(*) AS occurrences, count(DISTINCT sale) AS versions
FROM sales_data sale
GROUP BY sale_id
HAVING count(sale_id) > 1
