SELECT status,
       array_to_string(list_transform(string_split(lower(status), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')
           AS status_label,
       COUNT(*) AS count,
       SUM(CAST(total_amount AS DECIMAL(18,2))) AS revenue
FROM shop_orders
GROUP BY status
