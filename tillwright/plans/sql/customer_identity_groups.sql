WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS email
    FROM (SELECT customer_id, email FROM customer_data UNION ALL SELECT customer_id, email FROM incoming_customers)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM accounts a JOIN accounts b USING (email)
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON other = here
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
