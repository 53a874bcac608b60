WITH documents AS (
    SELECT message_id, if(json_valid(body), body, NULL) AS doc,
           coalesce(doc ->> '$.date."$date"', doc ->> 'date') AS date_text
    FROM sale_documents
), typed AS (
    SELECT message_id, doc,
           if(json_type(doc, 'sale_id') = 'VARCHAR', doc ->> 'sale_id', NULL) AS sale_id,
           if(json_type(doc, 'product_id') = 'VARCHAR', doc ->> 'product_id', NULL) AS product_id,
           if(json_type(doc, 'customer_id') = 'VARCHAR', doc ->> 'customer_id', NULL) AS customer_id,
           if(json_type(doc, 'quantity') LIKE '%BIGINT', try_cast(doc ->> 'quantity' AS INTEGER), NULL) AS quantity,
           if(json_type(doc, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'unit_price' AS DOUBLE), NULL) AS unit_price,
           if(json_type(doc, 'total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'total_amount' AS DOUBLE), NULL) AS total_amount,
           if(regexp_full_match(date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z'),
              try_cast(date_text AS TIMESTAMPTZ), NULL) AS date,
           if(json_type(doc, 'region') = 'VARCHAR', doc ->> 'region', NULL) AS region,
           if(json_type(doc, 'payment_method') = 'VARCHAR', doc ->> 'payment_method', NULL) AS payment_method,
           if(json_type(doc, 'status') = 'VARCHAR', doc ->> 'status', NULL) AS status
    FROM documents
)
SELECT * EXCLUDE (doc)
FROM typed
WHERE json_type(doc) = 'OBJECT'
