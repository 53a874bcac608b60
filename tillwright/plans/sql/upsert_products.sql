WITH sent AS (
    SELECT product_id, arg_max(name, (received_at, row_id)) AS name,
           arg_max(category, (received_at, row_id)) AS category,
           arg_max(price, (received_at, row_id)) FILTER (isfinite(price)) AS price,
           arg_max(stock, (received_at, row_id)) AS stock
    FROM incoming_products
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT coalesce(s.product_id, p.product_id) AS product_id, coalesce(s.name, p.name) AS name,
       coalesce(s.category, p.category) AS category, coalesce(s.price, p.price) AS price,
       coalesce(s.stock, p.stock) AS stock,
       CASE WHEN s.product_id IS NULL THEN 'kept' WHEN p.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM product_data p FULL JOIN sent s ON p.product_id = s.product_id
