WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
), n AS (
    SELECT COUNT(DISTINCT order_id) AS n FROM baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders,
       COUNT(*) / MAX(n.n) AS support
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
CROSS JOIN n
GROUP BY 1, 2
HAVING COUNT(*) >= 20
