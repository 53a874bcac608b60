SELECT *, count(sale_id) OVER (PARTITION BY sale_id) > 1 AS id_conflict
FROM (SELECT *, count(*) AS copies FROM sales_data GROUP BY ALL)
