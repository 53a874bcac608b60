SELECT * FROM product_data
