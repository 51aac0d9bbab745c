SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, payment_method,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders,
       COALESCE(SUM(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE status = 'completed'), 0)
           AS completed_revenue,
       COUNT(*) FILTER (WHERE status = 'completed') / COUNT(*) AS completion_rate
FROM shop_orders
GROUP BY 1, 2
