SELECT row_id, product_id,
       CASE WHEN product_id IS NULL THEN 'missing_id'
            WHEN product_id IN (SELECT product_id FROM product_data) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY product_id ORDER BY received_at, row_id) > 1 THEN 'repeated'
            ELSE 'loaded' END AS outcome
FROM incoming_products
