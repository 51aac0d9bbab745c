SELECT li.product_id, COUNT(*) AS lines, COUNT(DISTINCT o.customer_id) AS approx_buyers
FROM shop_order_items li
JOIN shop_orders o ON li.order_id = o.order_id
GROUP BY li.product_id
