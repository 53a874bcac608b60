SELECT *, quantity * unit_price AS expected_amount
FROM sales_data
WHERE isfinite(unit_price) AND isfinite(total_amount) AND abs(total_amount - expected_amount) > 0.005
