SELECT date, ratio(revenue, users) AS running_arpu, ratio(revenue, payers) AS running_arppu,
       ratio(revenue, orders) AS running_aov
FROM (
    SELECT date, sum(revenue) OVER so_far AS revenue, sum(new_users) OVER so_far AS users,
           sum(new_paying_users) OVER so_far AS payers, sum(paid_orders) OVER so_far AS orders
    FROM audience_day
    JOIN new_payer_day USING (date)
    LEFT JOIN new_user_day USING (date)
    WINDOW so_far AS (ORDER BY date)
)
