WITH days AS (
    SELECT DISTINCT o.customer_id, p.category, CAST(o.order_date AS DATE) AS day
    FROM shop_orders o
    JOIN shop_order_items i USING (order_id)
    JOIN shop_products p USING (product_id)
    WHERE o.status = 'completed' AND o.customer_id IS NOT NULL
      AND o.order_date IS NOT NULL AND p.category IS NOT NULL
), followed AS (
    SELECT [category] AS sequence, COUNT(DISTINCT customer_id) AS customers
    FROM days GROUP BY ALL
    UNION ALL
    SELECT [a.category, b.category], COUNT(DISTINCT a.customer_id)
    FROM days a
    JOIN days b ON b.customer_id = a.customer_id AND b.day > a.day
    GROUP BY ALL
    UNION ALL
    SELECT [a.category, b.category, c.category], COUNT(DISTINCT a.customer_id)
    FROM days a
    JOIN days b ON b.customer_id = a.customer_id AND b.day > a.day
    JOIN days c ON c.customer_id = a.customer_id AND c.day > b.day
    GROUP BY ALL
)
SELECT f.sequence, f.customers, f.customers / s.customers AS confidence
FROM followed f
LEFT JOIN followed s ON len(f.sequence) > 1 AND s.sequence = f.sequence[1:len(f.sequence) - 1]
WHERE f.customers >= 20
