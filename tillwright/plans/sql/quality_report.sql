SELECT count(*) AS total_records, count(sale_id) AS non_null_sale_ids, count(total_amount) AS non_null_amounts
FROM sales_data
