WITH o AS (
    SELECT order_id, customer_id, order_date,
           CAST(total_amount AS DECIMAL(18,2)) AS total_amount, status, payment_method,
           CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount
    FROM shop_orders
), numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, customer_id, order_date, total_amount,
                                              status, payment_method, discount_amount) AS copy_no
    FROM o
)
SELECT order_id, customer_id, order_date, total_amount, status, payment_method, discount_amount,
       list_sort(list_filter([
           CASE WHEN customer_id IS NULL THEN 'null_customer' END,
           CASE WHEN customer_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM shop_customers c WHERE c.customer_id = numbered.customer_id)
                THEN 'unknown_customer' END,
           CASE WHEN order_date IS NULL THEN 'null_order_date' END,
           CASE WHEN total_amount IS NULL THEN 'null_amount' END,
           CASE WHEN status IS NULL
                  OR status NOT IN ('completed', 'pending', 'cancelled', 'shipped')
                THEN 'bad_status' END,
           CASE WHEN copy_no > 1 THEN 'repeated' END], lambda x: x IS NOT NULL)) AS reasons
FROM numbered
