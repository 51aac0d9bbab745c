SELECT o.order_id, o.customer_id, CAST(o.order_date AS DATE) AS sale_date,
       li.product_id, p.category, li.quantity,
       CAST(li.unit_price AS DECIMAL(18,2)) AS unit_price,
       CAST(li.total_amount AS DECIMAL(18,2)) AS line_total
FROM shop_orders o
JOIN shop_order_items li ON o.order_id = li.order_id
JOIN shop_products p ON li.product_id = p.product_id
WHERE o.status = 'completed'
