WITH regions AS (
    SELECT region, coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_sales
    FROM sales_data
    WHERE status = 'completed'
    GROUP BY region
)
SELECT *,
       if(round(sum(total_sales) OVER (), 2) = 0, NULL,
          round(100 * total_sales / sum(total_sales) OVER (), 1)) AS share_pct
FROM regions
