WITH report AS (
    SELECT unnest(generate_series(min(delivered_at)::DATE, max(delivered_at)::DATE, INTERVAL 1 DAY))::DATE AS report_date
    FROM shop_order_feed
), known AS (
    SELECT report_date, order_id, order_date, status, total_amount
    FROM report JOIN shop_order_feed ON delivered_at::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, order_id ORDER BY delivered_at DESC) = 1
    UNION ALL
    SELECT report_date, o.order_id, order_date, status, total_amount
    FROM report CROSS JOIN (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN (SELECT order_id, min(delivered_at)::DATE AS fed FROM shop_order_feed GROUP BY 1) f USING (order_id)
    WHERE fed IS NULL OR fed > report_date
)
SELECT report_date, date_trunc('month', order_date)::DATE AS sale_month, count(DISTINCT order_id) AS orders,
       coalesce(sum(total_amount::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS revenue
FROM known WHERE status = 'completed' GROUP BY ALL
