WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM sales_data
    WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount) AND quantity > 0
      AND timezone('UTC', date) >= DATE '2026-01-01' - 90 AND timezone('UTC', date) < DATE '2026-01-01'
    GROUP BY product_id
)
SELECT product_id, stock, coalesce(units, 0) AS units_sold, units_sold / 90 AS daily_units,
       if(stock < 0, 0, stock) / (units / 90) AS days_of_cover
FROM product_data LEFT JOIN sold USING (product_id)
