SELECT s.*, name AS product_name, category, price, stock
FROM sales_data s JOIN product_data p ON s.product_id = p.product_id
