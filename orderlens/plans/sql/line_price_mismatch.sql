WITH p AS (
    SELECT DISTINCT product_id, CAST(price AS DECIMAL(18,2)) AS list_price FROM shop_products
), li AS (
    SELECT product_id, CAST(unit_price AS DECIMAL(18,2)) AS unit_price FROM shop_order_items
)
SELECT p.product_id, p.list_price, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE li.unit_price IS NOT NULL AND p.list_price IS NOT NULL
                          AND li.unit_price <> p.list_price) AS mismatched_lines,
       MIN(li.unit_price) AS min_unit_price,
       MAX(li.unit_price) AS max_unit_price
FROM p
JOIN li ON p.product_id = li.product_id
GROUP BY p.product_id, p.list_price
