SELECT *, ratio(revenue, active_users) AS arpu, ratio(revenue, paying_users) AS arppu,
       ratio(revenue, paid_orders) AS aov
FROM (
    SELECT span.date, window_days, sum(paid_revenue) AS revenue,
           count(DISTINCT user_id) AS active_users, count(DISTINCT payer_id) AS paying_users,
           count(*) FILTER (is_paid) AS paid_orders
    FROM (SELECT date, unnest([7, 28]) AS window_days FROM audience_day) AS span
    JOIN ledger ON ledger.date <= span.date AND ledger.date > span.date - window_days
    GROUP BY span.date, window_days
)
