WITH o AS (
    SELECT order_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS cents
    FROM shop_orders
    WHERE status = 'completed'
), m AS (
    SELECT month, COUNT(DISTINCT order_id) AS total_orders, SUM(cents) AS s, COUNT(cents) AS n,
           COUNT(DISTINCT customer_id) AS unique_customers
    FROM o GROUP BY 1
)
SELECT month, total_orders, CAST(CAST(s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN n > 0 THEN CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END)
                                 * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(30,0)) * 0.01 END
           AS avg_order_value,
       unique_customers
FROM m
