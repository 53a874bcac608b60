SELECT count(*) AS total, 3::BIGINT AS page, (count(*) + 99) // 100 AS total_pages
FROM sales_data
