WITH clean AS (
    SELECT * FROM sales_data WHERE status = 'completed' AND total_amount > 0 AND isfinite(total_amount)
), lines (report, label, members, revenue) AS (
    SELECT 'sales_by_region', region, count(*), sum(total_amount) FROM clean GROUP BY 2
    UNION ALL
    SELECT 'top_products', product_id, count(*), sum(total_amount) FROM clean GROUP BY 2
    UNION ALL
    SELECT 'monthly_trends', strftime(timezone('UTC', date), '%Y-%m'), count(*), sum(total_amount) FROM clean GROUP BY 2
    UNION ALL
    SELECT 'payment_analysis', payment_method, count(*), sum(total_amount) FROM clean GROUP BY 2
    UNION ALL
    SELECT 'customer_segments',
           CASE WHEN round(spend, 2) >= 5000 THEN 'High Value'
                WHEN round(spend, 2) >= 2000 THEN 'Medium Value'
                ELSE 'Low Value' END,
           count(*), sum(spend)
    FROM (SELECT sum(total_amount) AS spend FROM clean GROUP BY customer_id)
    GROUP BY 2
)
SELECT report, label,
       CASE WHEN report IN ('sales_by_region', 'top_products')
            THEN row_number() OVER (PARTITION BY report ORDER BY round(revenue, 2) DESC, label NULLS FIRST)
            WHEN report = 'monthly_trends'
            THEN row_number() OVER (PARTITION BY report ORDER BY label NULLS FIRST) END::INTEGER AS position,
       members, revenue, revenue / members AS average
FROM lines
QUALIFY report <> 'top_products' OR position <= 10
