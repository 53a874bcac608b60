SELECT row_number() OVER (
           ORDER BY sale_id NULLS FIRST, product_id NULLS FIRST, customer_id NULLS FIRST, quantity NULLS FIRST,
                    unit_price NULLS FIRST, total_amount NULLS FIRST, date NULLS FIRST, region NULLS FIRST,
                    payment_method NULLS FIRST, status NULLS FIRST
       ) AS position,
       *, count(*) OVER () AS total, 3::BIGINT AS page, (count(*) OVER () + 99) // 100 AS total_pages
FROM sales_data
QUALIFY position BETWEEN 251 AND 350
