WITH revenues AS (
    SELECT product_id, round(sum(total_amount) * 100)::HUGEINT AS cents
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount) AND product_id IS NOT NULL
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(cents) OVER ranking AS running, sum(cents) OVER () AS overall
    FROM revenues
    WINDOW ranking AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, position, 100 * running / overall AS cumulative_pct,
       CASE WHEN 100 * (running - cents) < 80 * overall THEN 'A'
            WHEN 100 * (running - cents) < 95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
