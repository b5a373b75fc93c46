SELECT *, ratio(100 * new_users_revenue, revenue) AS new_users_revenue_share,
       ratio(100 * revenue - 100 * new_users_revenue, revenue) AS old_users_revenue_share
FROM (
    SELECT date, sum(price) AS revenue, sum(price) FILTER (date = first_date) AS new_users_revenue
    FROM paid_unit LEFT JOIN first_seen USING (user_id)
    GROUP BY date
)
