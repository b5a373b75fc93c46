SELECT date, coalesce(new_users, 0) AS new_users,
       coalesce(first_action_payers, 0) AS first_action_payers,
       coalesce(new_paying_users, 0) AS new_paying_users,
       (sum(coalesce(new_users, 0)) OVER so_far)::BIGINT AS total_users,
       (sum(coalesce(new_paying_users, 0)) OVER so_far)::BIGINT AS total_paying_users
FROM active_date
LEFT JOIN new_user_day USING (date)
LEFT JOIN first_action_day USING (date)
LEFT JOIN new_payer_day USING (date)
WINDOW so_far AS (ORDER BY date)
