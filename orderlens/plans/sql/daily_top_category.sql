WITH units AS (
    SELECT CAST(o.order_date AS DATE) AS sale_date, p.category,
           SUM(li.quantity) AS category_quantity
    FROM shop_orders o
    JOIN shop_order_items li ON o.order_id = li.order_id
    JOIN shop_products p ON li.product_id = p.product_id
    WHERE o.status = 'completed'
    GROUP BY 1, 2
)
SELECT sale_date, category, category_quantity
FROM units
QUALIFY ROW_NUMBER() OVER (PARTITION BY sale_date
                           ORDER BY category_quantity DESC NULLS FIRST,
                                    category ASC NULLS LAST) = 1
