SELECT date, coalesce(new_users, 0) AS new_users
FROM active_date LEFT JOIN new_user_day USING (date)
