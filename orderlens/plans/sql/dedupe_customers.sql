SELECT customer_id, first_name, last_name, email, registration_date, country, city, age,
       customer_segment, COUNT(*) AS copies
FROM shop_customers
GROUP BY ALL
