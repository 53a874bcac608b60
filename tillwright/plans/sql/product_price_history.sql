WITH prices AS (
    SELECT product_id, NULL::TIMESTAMPTZ AS received_at, price FROM product_data WHERE isfinite(price)
    UNION ALL
    SELECT product_id, received_at, arg_max(price, row_id)
    FROM incoming_products
    WHERE isfinite(price) AND product_id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT * FROM prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_time)::INTEGER AS version, price, received_at AS valid_from,
       lead(received_at) OVER in_time AS valid_to
FROM runs
WINDOW in_time AS (PARTITION BY product_id ORDER BY received_at NULLS FIRST)
