WITH sold AS (
    SELECT order_id, date_trunc('month', order_date)::DATE AS month, customer_id
    FROM shop_orders WHERE status = 'completed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date NULLS LAST, customer_id NULLS LAST) = 1
), lines AS (
    SELECT s.order_id, s.month, s.customer_id, c.country, p.category, i.quantity,
           i.total_amount::DECIMAL(18, 2) AS amount
    FROM shop_order_items i
    JOIN sold s USING (order_id)
    LEFT JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY 1) p USING (product_id)
    LEFT JOIN (SELECT customer_id, min(country) AS country FROM shop_customers GROUP BY 1) c
        ON c.customer_id = s.customer_id
)
SELECT month, country, category,
       grouping(month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM lines GROUP BY CUBE (month, country, category)
HAVING count(*) > 0
