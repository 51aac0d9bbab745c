WITH o AS (
    SELECT CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS cents
    FROM shop_orders
    WHERE status = 'completed'
), a AS (
    SELECT SUM(cents) AS s, COUNT(cents) AS n FROM o
)
SELECT (SELECT COUNT(*) FROM shop_customers) AS total_customers,
       (SELECT COUNT(*) FROM shop_products) AS total_products,
       (SELECT COUNT(*) FROM shop_orders) AS total_orders,
       CAST(CAST(COALESCE(s, 0) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(28,2)) AS total_revenue,
       COALESCE(CASE WHEN n > 0 THEN CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END)
                 * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(30,0)) * 0.01 END, 0)
           AS avg_order_value
FROM a
