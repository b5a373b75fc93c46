SELECT *, ratio(revenue, active_users) AS arpu, ratio(revenue, paying_users) AS arppu,
       ratio(revenue, paid_orders) AS aov
FROM (
    SELECT grain, period_start, sum(paid_revenue) AS revenue,
           count(DISTINCT user_id) AS active_users, count(DISTINCT payer_id) AS paying_users,
           count(*) FILTER (is_paid) AS paid_orders
    FROM (
        SELECT *, unnest(['week', 'month', 'all']) AS grain,
               unnest([date_trunc('week', date), date_trunc('month', date), NULL])::DATE
                   AS period_start
        FROM ledger
        WHERE date IS NOT NULL
    )
    GROUP BY grain, period_start
)
