SELECT *, active_users - new_users AS returning_users,
       (sum(new_users) OVER (ORDER BY date))::BIGINT AS total_users
FROM (
    SELECT date, count(DISTINCT user_id) AS active_users,
           count(DISTINCT user_id) FILTER (date = first_date) AS new_users
    FROM visit JOIN first_seen USING (user_id)
    GROUP BY date
)
