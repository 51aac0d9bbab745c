WITH h AS (
    SELECT DISTINCT order_id, customer_id, order_date,
           CAST(total_amount AS DECIMAL(18,2)) AS total_amount, status, payment_method,
           CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount
    FROM shop_orders
), l AS (
    SELECT order_id, COUNT(*) AS line_count,
           SUM(CAST(total_amount AS DECIMAL(18,2))) AS lines_total
    FROM shop_order_items
    GROUP BY order_id
)
SELECT h.order_id, h.total_amount AS header_total, l.lines_total,
       COALESCE(l.line_count, 0) AS line_count,
       h.total_amount - l.lines_total AS difference
FROM h
LEFT JOIN l ON h.order_id = l.order_id
WHERE h.total_amount IS DISTINCT FROM l.lines_total
