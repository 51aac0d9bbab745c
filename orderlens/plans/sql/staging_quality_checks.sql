SELECT 'Customer count' AS check_name, COUNT(*) AS observed, '> 900' AS expected,
       COUNT(*) > 900 AS passed FROM shop_customers
UNION ALL
SELECT 'Product count', COUNT(*), '> 190', COUNT(*) > 190 FROM shop_products
UNION ALL
SELECT 'Order count', COUNT(*), '> 4000', COUNT(*) > 4000 FROM shop_orders
UNION ALL
SELECT 'Order items count', COUNT(*), '> 10000', COUNT(*) > 10000 FROM shop_order_items
UNION ALL
SELECT 'Null emails', COUNT(*) FILTER (WHERE email IS NULL), '= 0',
       COUNT(*) FILTER (WHERE email IS NULL) = 0 FROM shop_customers
UNION ALL
SELECT 'Negative prices', COUNT(*) FILTER (WHERE CAST(price AS DECIMAL(18,2)) <= 0), '= 0',
       COUNT(*) FILTER (WHERE CAST(price AS DECIMAL(18,2)) <= 0) = 0 FROM shop_products
