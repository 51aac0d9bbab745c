WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), first AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1
), counts AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER)
               AS months_since,
           COUNT(*) AS customers
    FROM active a JOIN first f ON a.customer_id = f.customer_id
    GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.customers, s.cohort_size,
       c.customers / s.cohort_size AS retention
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month
