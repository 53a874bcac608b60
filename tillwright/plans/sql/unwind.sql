SELECT s.*,
       {'product_id': p.product_id, 'name': name, 'category': category, 'price': price, 'stock': stock} AS product_info
FROM sales_data s JOIN product_data p ON s.product_id = p.product_id
