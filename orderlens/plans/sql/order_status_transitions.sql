WITH v AS (
    SELECT DISTINCT order_id, delivered_at, status FROM shop_order_feed
), steps AS (
    SELECT order_id,
           LAG(status) OVER (PARTITION BY order_id ORDER BY delivered_at) AS from_status,
           status AS to_status,
           ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY delivered_at) AS pos
    FROM v
)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT order_id) AS orders
FROM steps
WHERE pos > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
