WITH v AS (
    SELECT DISTINCT order_id, order_date, delivered_at,
           CAST(delivered_at AS DATE) AS delivery_date
    FROM shop_order_feed
)
SELECT delivery_date, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE delivered_at > order_date + INTERVAL 3 DAY) AS late_versions,
       MAX(CAST(trunc((epoch_us(delivered_at) - epoch_us(order_date)) / 3600000000.0) AS BIGINT))
           AS max_delay_hours,
       COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM v u
           WHERE u.delivery_date = v.delivery_date AND u.delivered_at < v.delivered_at
             AND u.order_date > v.order_date)) AS out_of_order
FROM v
GROUP BY delivery_date
