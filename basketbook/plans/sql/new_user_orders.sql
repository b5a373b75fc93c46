SELECT date, user_id, order_id, revenue, coalesce(date = first_date, false) AS is_new
FROM basket JOIN paid USING (order_id) LEFT JOIN first_seen USING (user_id)
WHERE known_units > 0
