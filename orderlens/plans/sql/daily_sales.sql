WITH o AS (
    SELECT order_id, customer_id, CAST(order_date AS DATE) AS sale_date,
           CAST(CAST(total_amount AS DECIMAL(18,2)) * 100 AS HUGEINT) AS cents
    FROM shop_orders
    WHERE status = 'completed'
), m AS (
    SELECT sale_date, COUNT(DISTINCT order_id) AS total_orders,
           SUM(cents) AS s, COUNT(cents) AS n, COUNT(DISTINCT customer_id) AS unique_customers
    FROM o GROUP BY 1
), units AS (
    SELECT o.sale_date, p.category, SUM(li.quantity) AS category_quantity
    FROM o
    JOIN shop_order_items li ON o.order_id = li.order_id
    JOIN shop_products p ON li.product_id = p.product_id
    GROUP BY 1, 2
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sale_date
                                 ORDER BY category_quantity DESC NULLS FIRST,
                                          category ASC NULLS LAST) AS rn
    FROM units
)
SELECT m.sale_date, m.total_orders,
       CAST(CAST(m.s AS DECIMAL(30,0)) * 0.01 AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN n > 0 THEN CAST((CASE WHEN s < 0 THEN -1 ELSE 1 END)
                                 * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(30,0)) * 0.01 END
           AS avg_order_value,
       m.unique_customers,
       COALESCE(r.category, 'Unknown') AS top_category
FROM m
LEFT JOIN ranked r ON m.sale_date = r.sale_date AND r.rn = 1
