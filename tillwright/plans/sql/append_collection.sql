SELECT * FROM sales_data
UNION ALL
SELECT * EXCLUDE (row_id, received_at) FROM incoming_sales
