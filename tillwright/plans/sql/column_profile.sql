WITH cells AS (
    SELECT 'sales_data' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_data' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_data' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM information_schema.columns LEFT JOIN frequencies USING (table_name, column_name)
WHERE table_name IN ('sales_data', 'product_data', 'customer_data')
GROUP BY ALL
