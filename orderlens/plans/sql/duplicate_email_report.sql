WITH e AS (
    SELECT DISTINCT lower(trim(email)) AS email_key, customer_id
    FROM shop_customers
    WHERE email IS NOT NULL
)
SELECT email_key, COUNT(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM e
GROUP BY email_key
HAVING COUNT(*) >= 2
