SELECT DISTINCT * EXCLUDE (received_at),
       if(sale_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND date IS NOT NULL
          AND quantity >= 1 AND total_amount >= 0 AND isfinite(total_amount), 'loaded', 'rejected') AS outcome
FROM incoming_sales
