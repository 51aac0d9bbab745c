WITH days AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT customer_id,
           CAST(day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER)
               AS days_between
    FROM days
)
SELECT days_between, COUNT(*) AS gaps, COUNT(DISTINCT customer_id) AS customers
FROM gaps
WHERE days_between IS NOT NULL
GROUP BY days_between
