WITH visits AS (
    SELECT DISTINCT customer_id, order_date::DATE AS day FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), waits AS (
    SELECT CASE WHEN n = 1 THEN 'One-time Buyer' WHEN n <= 5 THEN 'Regular Customer'
                WHEN n <= 10 THEN 'Loyal Customer' ELSE 'VIP Customer' END AS customer_tier,
           coalesce(following, (SELECT max(order_date)::DATE FROM shop_orders)) - day AS days,
           following IS NOT NULL AS is_over
    FROM (SELECT *, row_number() OVER w AS n, lead(day) OVER w AS following
          FROM visits WINDOW w AS (PARTITION BY customer_id ORDER BY day))
), lengths AS (
    SELECT a.customer_tier, a.days::INTEGER AS days, count(*) AS waiting,
           count(*) FILTER (b.is_over AND b.days = a.days) AS ended
    FROM (SELECT DISTINCT customer_tier, days FROM waits WHERE is_over) a
    JOIN waits b ON a.customer_tier = b.customer_tier AND b.days >= a.days
    GROUP BY ALL
)
SELECT customer_tier, days, waiting, ended,
       product(1 - ended / waiting) OVER (PARTITION BY customer_tier ORDER BY days) AS not_yet
FROM lengths
