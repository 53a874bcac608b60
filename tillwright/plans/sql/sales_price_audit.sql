WITH sent AS (
    SELECT product_id, received_at, arg_max(price, row_id) AS price
    FROM incoming_products
    WHERE isfinite(price)
    GROUP BY ALL
), priced AS (
    SELECT s.*, if(s.date IS NULL, NULL, coalesce(sent.price, p.price)) AS list_price
    FROM (SELECT DISTINCT row_id, product_id, date, unit_price FROM incoming_sales) s
    ASOF LEFT JOIN sent ON s.product_id = sent.product_id AND s.date >= sent.received_at
    LEFT JOIN product_data p ON s.product_id = p.product_id AND isfinite(p.price)
)
SELECT *,
       CASE WHEN list_price IS NULL OR unit_price IS NULL OR NOT isfinite(unit_price) THEN 'unknown'
            WHEN list_price - unit_price > 0.005 THEN 'below'
            WHEN unit_price - list_price > 0.005 THEN 'above'
            ELSE 'match' END AS verdict
FROM priced
