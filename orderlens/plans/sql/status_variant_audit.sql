SELECT status, COUNT(*) AS rows, SUM(CAST(total_amount AS DECIMAL(18,2))) AS amount,
       CASE WHEN lower(trim(status)) IN ('completed', 'pending', 'cancelled', 'shipped')
            THEN lower(trim(status)) END AS canonical_match
FROM shop_orders
WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'shipped')
GROUP BY status
