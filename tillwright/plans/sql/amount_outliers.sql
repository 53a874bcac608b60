WITH clean AS (
    SELECT *, round(total_amount * 100) AS cents
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
), quartiles AS (
    SELECT product_id, list(cents ORDER BY cents)[(count(*) + 3) // 4] AS low,
           list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS high
    FROM clean
    GROUP BY product_id
)
SELECT clean.* EXCLUDE (cents), low / 100 AS q1, high / 100 AS q3
FROM clean JOIN quartiles USING (product_id)
WHERE cents < low - 3 * (high - low) OR cents > high + 3 * (high - low)
