WITH li AS (
    SELECT order_id, product_id, quantity, CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
           CAST(total_amount AS DECIMAL(18,2)) AS total_amount
    FROM shop_order_items
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, product_id, quantity, unit_price,
                                              total_amount) AS copy_no
    FROM li
)
SELECT order_id, product_id, quantity, unit_price, total_amount,
       list_sort(list_filter([
           CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = numbered.order_id)
                THEN 'unknown_order' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM shop_products p
                                 WHERE p.product_id = numbered.product_id)
                THEN 'unknown_product' END,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
           CASE WHEN unit_price IS NULL THEN 'null_price' END,
           CASE WHEN copy_no > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
FROM numbered
