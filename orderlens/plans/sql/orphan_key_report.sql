SELECT 'shop_orders.customer_id' AS reference, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE o.customer_id IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE o.customer_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS dangling_rows,
       COUNT(DISTINCT o.customer_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS dangling_keys
FROM shop_orders o
UNION ALL
SELECT 'shop_order_items.order_id', COUNT(*),
       COUNT(*) FILTER (WHERE li.order_id IS NULL),
       COUNT(*) FILTER (WHERE li.order_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM shop_orders o WHERE o.order_id = li.order_id)),
       COUNT(DISTINCT li.order_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM shop_orders o WHERE o.order_id = li.order_id))
FROM shop_order_items li
UNION ALL
SELECT 'shop_order_items.product_id', COUNT(*),
       COUNT(*) FILTER (WHERE li.product_id IS NULL),
       COUNT(*) FILTER (WHERE li.product_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM shop_products p WHERE p.product_id = li.product_id)),
       COUNT(DISTINCT li.product_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM shop_products p WHERE p.product_id = li.product_id))
FROM shop_order_items li
