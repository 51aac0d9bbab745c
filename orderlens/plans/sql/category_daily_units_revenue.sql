SELECT CAST(o.order_date AS DATE) AS sale_date, p.category,
       SUM(li.quantity) AS units,
       COALESCE(SUM(CAST(li.total_amount AS DECIMAL(18,2))), 0) AS revenue,
       COUNT(*) AS lines
FROM shop_orders o
JOIN shop_order_items li ON o.order_id = li.order_id
JOIN shop_products p ON li.product_id = p.product_id
WHERE o.status = 'completed'
GROUP BY 1, 2
