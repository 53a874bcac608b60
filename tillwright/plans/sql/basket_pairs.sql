WITH members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, date) AS basket, product_id
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS a_baskets, b.baskets AS b_baskets, count(*) / a.baskets AS confidence,
       count(*) * (SELECT max(basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
