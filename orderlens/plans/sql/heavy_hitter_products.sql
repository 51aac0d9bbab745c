WITH units AS (
    SELECT product_id, quantity
    FROM shop_order_items
    WHERE quantity > 0
      AND order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
), per_product AS (
    SELECT product_id, SUM(quantity) AS approx_units FROM units GROUP BY product_id
), total AS (
    SELECT SUM(quantity) AS u FROM units
)
SELECT product_id, approx_units, approx_units / u AS approx_share
FROM per_product, total
WHERE approx_units >= 0.01 * u
