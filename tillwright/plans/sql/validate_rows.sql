SELECT *,
       concat_ws(
           ',',
           if(sale_id IS NULL, 'missing_sale_id', NULL),
           if(product_id IS NULL, 'missing_product_id', NULL),
           if(customer_id IS NULL, 'missing_customer_id', NULL),
           if(quantity IS NULL, 'missing_quantity', NULL),
           if(total_amount IS NULL, 'missing_total_amount', NULL),
           if(date IS NULL, 'missing_date', NULL),
           if(quantity < 1, 'range_quantity', NULL),
           if(total_amount < 0 OR NOT isfinite(total_amount), 'range_total_amount', NULL)
       ) AS violations
FROM sales_data
