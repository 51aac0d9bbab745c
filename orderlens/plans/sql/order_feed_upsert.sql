WITH versions AS (
    SELECT DISTINCT order_id, customer_id, order_date,
           CAST(total_amount AS DECIMAL(18,2)) AS total_amount, status, payment_method,
           CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount, delivered_at
    FROM shop_order_feed
), latest AS (
    SELECT * FROM versions
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY delivered_at DESC) = 1
), untouched AS (
    SELECT DISTINCT order_id, customer_id, order_date,
           CAST(total_amount AS DECIMAL(18,2)) AS total_amount, status, payment_method,
           CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
           CAST(NULL AS TIMESTAMP) AS delivered_at
    FROM shop_orders
    WHERE order_id NOT IN (SELECT order_id FROM shop_order_feed)
)
SELECT * FROM latest
UNION ALL
SELECT * FROM untouched
