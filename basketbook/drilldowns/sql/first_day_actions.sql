SELECT user_id, order_id, time::DATE AS date, coalesce(date = first_date, false) AS is_first_day
FROM user_actions LEFT JOIN first_seen USING (user_id)
