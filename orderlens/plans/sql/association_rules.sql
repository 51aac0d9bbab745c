WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
), n AS (
    SELECT COUNT(DISTINCT order_id) AS n FROM baskets
), items AS (
    SELECT product_id, COUNT(*) AS item_orders FROM baskets GROUP BY product_id
), pairs AS (
    SELECT a.product_id AS x, b.product_id AS y, COUNT(*) AS orders
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
    HAVING COUNT(*) >= 20
)
SELECT p.x AS antecedent, p.y AS consequent, p.orders,
       p.orders / ia.item_orders AS confidence,
       p.orders / ia.item_orders * n.n / ic.item_orders AS lift
FROM pairs p
JOIN items ia ON ia.product_id = p.x
JOIN items ic ON ic.product_id = p.y
CROSS JOIN n
WHERE p.orders / ia.item_orders >= 0.1
