SELECT *,
       sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL OR quantity IS NULL OR total_amount IS NULL
           AS has_null,
       coalesce(total_amount < 0 OR quantity < 0, false) AS has_negative
FROM sales_data
WHERE has_null OR has_negative
