WITH RECURSIVE members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date) AS basket, product_id
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
), subsets (basket, products) AS (
    SELECT basket, [product_id] FROM members
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM subsets JOIN members USING (basket)
    WHERE product_id > products[-1] AND len(products) < 5
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM members) AS support
FROM subsets
WHERE len(products) >= 3
GROUP BY products
HAVING count(*) >= 3 AND count(*) * 100000 >= (SELECT max(basket) FROM members)
