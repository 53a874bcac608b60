SELECT count(*) AS duplicate_records
FROM (SELECT sale_id FROM sales_data GROUP BY sale_id HAVING count(sale_id) > 1)
